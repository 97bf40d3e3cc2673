-- Load-log rows of the log's first feed URL in text order.
SELECT file_url, file_md5, date_T_download
FROM download_log
WHERE file_url = (SELECT min(file_url) FROM download_log)
