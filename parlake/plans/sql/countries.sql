-- One row per valid country document (latest landing per 'pays/' member).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member ORDER BY landed_at DESC, archive DESC, content DESC) AS rn
    FROM catalog_files
    WHERE starts_with(member, 'pays/') AND ends_with(member, '.json')
), docs AS (
    SELECT CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS doc
    FROM ranked WHERE rn = 1
)
SELECT json_extract_string(doc, '$.pays.uid') AS uid,
       json_extract_string(doc, '$.pays.code_insee') AS code_insee,
       json_extract_string(doc, '$.pays.libelleInsee') AS libelleInsee,
       json_extract_string(doc, '$.pays.nomCourant') AS nomCourant,
       json_extract_string(doc, '$.pays.code_iso2A') AS code_iso2A,
       json_extract_string(doc, '$.pays.code_iso3A') AS code_iso3A,
       json_extract_string(doc, '$.pays.code_iso3N') AS code_iso3N,
       json_extract_string(doc, '$.pays.libelleIso') AS libelleIso,
       json_extract_string(doc, '$.pays.libelleANCourt') AS libelleANCourt,
       json_extract_string(doc, '$.pays.libelleANLong') AS libelleANLong,
       json_extract_string(doc, '$.pays.sourceJuridique') AS sourceJuridique,
       json_extract_string(doc, '$.pays.activ') AS activ,
       TIMESTAMP '2025-07-04 00:00:00' AS date_T_insert
FROM docs
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
