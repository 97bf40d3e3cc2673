-- Meetings per convening body and month of their start, with cancelled and confirmed counts.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member ORDER BY landed_at DESC, archive DESC, content DESC) AS rn
    FROM meeting_files
    WHERE starts_with(member, 'json/reunion/') AND ends_with(member, '.json')
), docs AS (
    SELECT CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS doc
    FROM ranked WHERE rn = 1
), meetings AS (
    SELECT json_extract_string(doc, '$.reunion.organeReuniRef') AS organeReuniRef,
           json_extract_string(doc, '$.reunion.timeStampDebut') AS ts,
           json_extract_string(doc, '$.reunion.cycleDeVie.etat') AS etat
    FROM docs
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
)
SELECT organeReuniRef, substr(ts, 1, 7) AS month, count(*) AS meetings,
       count(*) FILTER (WHERE etat = 'Annulé') AS cancelled,
       count(*) FILTER (WHERE etat = 'Confirmé') AS confirmed
FROM meetings
GROUP BY organeReuniRef, substr(ts, 1, 7)
