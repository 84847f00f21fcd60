-- The requests whose company is a keyword of a listed company, with its symbol.
SELECT DISTINCT request_id, url, requested_at, symbol
FROM article_requests
JOIN company_keywords ON lower(trim(company, ' ')) = lower(keyword)
WHERE symbol IS NOT NULL
