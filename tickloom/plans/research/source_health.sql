WITH deliveries AS (
    SELECT 'history' AS source, response_id, run_ts AS called_at, status_code, landed_at
    FROM history_responses
    UNION ALL
    SELECT 'quote', response_id, run_ts, status_code, landed_at FROM quote_responses
    UNION ALL
    SELECT 'feed', response_id, run_ts, status_code, landed_at FROM feed_responses
    UNION ALL
    SELECT 'page', response_id, fetched_at, status_code, landed_at FROM page_responses
)
SELECT
    source,
    timezone('UTC', called_at)::DATE AS call_date,
    count(DISTINCT response_id) AS calls,
    count(DISTINCT response_id) FILTER (status_code IS NULL) AS network_errors,
    count(DISTINCT response_id) FILTER (status_code >= 400) AS http_errors,
    count(DISTINCT response_id) FILTER (status_code = 429) AS throttled,
    count(DISTINCT response_id) FILTER (landed_at > called_at + INTERVAL 1 HOUR) AS late_calls,
    count(*) - calls AS extra_copies,
    (network_errors + http_errors) / calls AS failure_rate
FROM deliveries
GROUP BY source, call_date
