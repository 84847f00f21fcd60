WITH polls AS (
    SELECT
        symbol, run_ts,
        coalesce(min(attempt) FILTER (status_code = 200 AND attempt BETWEEN 1 AND 3), 3) AS attempt
    FROM quote_responses
    GROUP BY ALL
)
SELECT
    symbol, run_ts,
    attempt AS attempts,
    [0, 2, 6][attempt] AS backoff_seconds,
    status_code, body,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'Max retries exceeded' END AS error
FROM polls
LEFT JOIN quote_responses USING (symbol, run_ts, attempt)
QUALIFY row_number() OVER (
    PARTITION BY symbol, run_ts ORDER BY status_code IS DISTINCT FROM 200, response_id DESC
) = 1
