-- uses: quote_ingest
WITH polls AS (
    SELECT
        *,
        min(quote_ts) FILTER (error IS NULL) OVER (
            PARTITION BY symbol ORDER BY quote_ts DESC
        ) AS recovered_ts
    FROM quote_ingest
)
SELECT
    symbol,
    min(quote_ts) AS first_ts,
    max(quote_ts) AS last_ts,
    count(*) AS failed_polls,
    count(*) FILTER (error = 'Max retries exceeded') AS exhausted_polls,
    recovered_ts
FROM polls
WHERE error IS NOT NULL
GROUP BY symbol, recovered_ts
HAVING count(*) >= 2
