-- The status and size of each URL's last download; the size is null if that download failed.
SELECT url, status_code AS page_status, if(status_code < 400, length(body), NULL) AS html_length
FROM page_responses
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
