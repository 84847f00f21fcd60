-- uses: page_outcomes
SELECT DISTINCT
    request_id, url,
    coalesce(company, 'a company') AS company,
    CASE
        WHEN coalesce(url, '') = '' THEN 'missing_url'
        WHEN html_length IS NULL THEN 'fetch_failed'
        ELSE 'ok'
    END AS outcome,
    page_status,
    html_length::INTEGER AS html_length
FROM article_requests
LEFT JOIN page_outcomes USING (url)
