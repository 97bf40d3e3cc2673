-- Published ballot totals next to the totals counted from the named votes.
WITH ballots AS (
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
), votes AS (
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
), counted AS (
    SELECT uid, count(*) AS counted_votants,
           count(*) FILTER (WHERE type_vote IN ('pour', 'contre')) AS counted_exprimes
    FROM votes WHERE type_vote IN ('pour', 'contre', 'abstention')
    GROUP BY uid
), joined AS (
    SELECT b.uid,
           CASE WHEN regexp_full_match(b.nb_votants, '[0-9]+') THEN TRY_CAST(b.nb_votants AS BIGINT) END AS published_votants,
           coalesce(c.counted_votants, 0) AS counted_votants,
           CASE WHEN regexp_full_match(b.suffrages_exprimes, '[0-9]+') THEN TRY_CAST(b.suffrages_exprimes AS BIGINT) END
               AS published_exprimes,
           coalesce(c.counted_exprimes, 0) AS counted_exprimes
    FROM ballots b LEFT JOIN counted c ON b.uid = c.uid
)
SELECT uid, published_votants, counted_votants, published_exprimes, counted_exprimes,
       coalesce(published_votants IS NOT NULL AND published_exprimes IS NOT NULL
                AND published_votants = counted_votants AND published_exprimes = counted_exprimes, false) AS matches
FROM joined
