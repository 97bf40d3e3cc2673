-- Identifiers decoded from every distinct amendment member path ending in '.json'.
WITH paths AS (
    SELECT DISTINCT member AS filename, replace(member, '.json', '') AS bare
    FROM amendment_files WHERE ends_with(member, '.json')
), parts AS (
    SELECT filename, string_split(bare, '/') AS seg FROM paths
), ids AS (
    SELECT filename,
           coalesce(seg[len(seg)], '') AS id_amendement,
           CASE WHEN len(seg) >= 2 THEN seg[len(seg) - 1] ELSE '' END AS id_texte,
           CASE WHEN len(seg) >= 3 THEN seg[len(seg) - 2] ELSE '' END AS id_dossier_legislatif
    FROM parts
)
SELECT filename, id_amendement, id_texte, id_dossier_legislatif,
       substr(id_texte, 1, 4) AS nature_texte,
       substr(id_texte, 5, 2) AS source_texte,
       regexp_extract(id_texte, '(BTS|BTC|BTG|B)([0-9]*)', 1) AS prefix_bibard,
       regexp_extract(id_texte, '(BTS|BTC|BTG|B)([0-9]*)', 2) AS numero_bibard,
       regexp_extract(id_amendement, '(SEA|PO[0-9]*)', 1) AS code_organe,
       regexp_extract(id_amendement, 'P([0-9]*)D', 1) AS numero_partie,
       regexp_extract(id_amendement, 'D([0-9]*)N([0-9]*)', 1) AS numero_deliberation,
       regexp_extract(id_amendement, 'D([0-9]*)N([0-9]*)', 2) AS numero_court
FROM ids
