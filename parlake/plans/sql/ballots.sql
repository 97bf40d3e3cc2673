-- One row per valid ballot document (latest landing per 'json/' member), load time first.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member ORDER BY landed_at DESC, archive DESC, content DESC) AS rn
    FROM ballot_files
    WHERE starts_with(member, 'json/') AND ends_with(member, '.json')
), docs AS (
    SELECT CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS doc
    FROM ranked WHERE rn = 1
)
SELECT TIMESTAMP '2025-07-04 00:00:00' AS date_T_insert,
       json_extract_string(doc, '$.scrutin.uid') AS uid,
       json_extract_string(doc, '$.scrutin.numero') AS numero,
       json_extract_string(doc, '$.scrutin.organeRef') AS organeRef,
       json_extract_string(doc, '$.scrutin.legislature') AS legislature,
       json_extract_string(doc, '$.scrutin.dateScrutin') AS date_scrutin,
       json_extract_string(doc, '$.scrutin.titre') AS titre,
       json_extract_string(doc, '$.scrutin.sort.code') AS resultat_code,
       json_extract_string(doc, '$.scrutin.sort.libelle') AS resultat_libelle,
       json_extract_string(doc, '$.scrutin.syntheseVote.nombreVotants') AS nb_votants,
       json_extract_string(doc, '$.scrutin.syntheseVote.suffragesExprimes') AS suffrages_exprimes,
       json_extract_string(doc, '$.scrutin.syntheseVote.nbrSuffragesRequis') AS seuil,
       json_extract_string(doc, '$.scrutin.lieuVote') AS lieu_vote
FROM docs
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
