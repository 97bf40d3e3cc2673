-- Per feed: checks, distinct checksums, checksum changes, first and last check.
WITH ordered AS (
    SELECT *, last_value(published_md5 IGNORE NULLS) OVER (
               PARTITION BY file_url ORDER BY checked_at, check_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_md5
    FROM feed_checks
)
SELECT file_url, count(*) AS checks, count(DISTINCT published_md5) AS distinct_checksums,
       count(*) FILTER (WHERE published_md5 IS NOT NULL AND previous_md5 IS NOT NULL
                        AND published_md5 <> previous_md5) AS changes,
       min(checked_at) AS first_check, max(checked_at) AS last_check
FROM ordered
GROUP BY file_url
