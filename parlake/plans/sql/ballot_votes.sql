-- Named votes: latest landing per 'json/' member, valid JSON objects only; groups and each
-- bucket's voters may be a list or one lone object.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member ORDER BY landed_at DESC, archive DESC, content DESC) AS rn
    FROM ballot_files
    WHERE starts_with(member, 'json/') AND ends_with(member, '.json')
), docs AS (
    SELECT CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS doc
    FROM ranked WHERE rn = 1
), valid AS (
    SELECT doc FROM docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
), grp AS (
    SELECT json_extract_string(doc, '$.scrutin.uid') AS uid,
           json_extract(doc, '$.scrutin.ventilationVotes.organe.groupes.groupe') AS g
    FROM valid
), groups AS (
    SELECT uid, unnest(CASE json_type(g) WHEN 'ARRAY' THEN json_extract(g, '$[*]')
                                         WHEN 'OBJECT' THEN [g] ELSE []::JSON[] END) AS grp
    FROM grp
), buckets AS (
    SELECT uid, json_extract_string(grp, '$.organeRef') AS groupe_organe, b.type_vote,
           json_extract(grp, '$.vote.decompteNominatif.' || b.bucket || '.votant') AS v
    FROM groups, (VALUES ('pour', 'pours'), ('contre', 'contres'), ('abstention', 'abstentions'),
                         ('nonVotant', 'nonVotants')) AS b(type_vote, bucket)
), voters AS (
    SELECT uid, groupe_organe, type_vote,
           unnest(CASE json_type(v) WHEN 'ARRAY' THEN json_extract(v, '$[*]')
                                    WHEN 'OBJECT' THEN [v] ELSE []::JSON[] END) AS p
    FROM buckets
)
SELECT uid, groupe_organe, type_vote,
       json_extract_string(p, '$.acteurRef') AS acteurRef,
       json_extract_string(p, '$.mandatRef') AS mandatRef,
       json_extract_string(p, '$.parDelegation') AS parDelegation,
       json_extract_string(p, '$.numPlace') AS numPlace,
       json_extract_string(p, '$.causePositionVote') AS cause,
       TIMESTAMP '2025-07-04 00:00:00' AS date_T_insert
FROM voters
