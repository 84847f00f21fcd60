WITH answers AS (
    SELECT symbol, run_ts, attempt, CASE WHEN json_valid(body) THEN body::JSON END AS answer
    FROM quote_responses
    WHERE status_code = 200 AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY symbol, run_ts ORDER BY attempt, response_id DESC) = 1
),
polls AS (
    SELECT
        symbol, run_ts, answer,
        CASE
            WHEN attempt IS NULL THEN 'Max retries exceeded'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'Bad response'
            WHEN json_type(answer, '$.currentPrice') <> 'OBJECT' THEN 'Bad response'
        END AS error
    FROM (SELECT DISTINCT symbol, run_ts FROM quote_responses)
    LEFT JOIN answers USING (symbol, run_ts)
)
SELECT
    symbol,
    run_ts AS quote_ts,
    CASE
        WHEN error IS NOT NULL THEN NULL
        WHEN json_exists(answer, '$.currentPrice.BSE') THEN answer ->> '$.currentPrice.BSE'
        ELSE '0.0'
    END AS bse_price,
    CASE
        WHEN error IS NOT NULL THEN NULL
        WHEN json_exists(answer, '$.currentPrice.NSE') THEN answer ->> '$.currentPrice.NSE'
        ELSE '0.0'
    END AS nse_price,
    CASE WHEN error IS NULL THEN run_ts END AS last_updated,
    error
FROM polls
