-- uses: named_requests, ensemble_verdict
WITH opinions AS (
    SELECT
        regexp_replace(symbol, '\.NS$', '') AS ticker,
        timezone('UTC', requested_at)::DATE AS news_date,
        final_label
    FROM named_requests
    JOIN ensemble_verdict USING (request_id)
    WHERE url <> '' AND final_label IN ('positive', 'neutral', 'negative')
    QUALIFY row_number() OVER (
        PARTITION BY ticker, news_date, url ORDER BY requested_at DESC, request_id DESC
    ) = 1
)
SELECT
    ticker, news_date,
    count(*) AS articles,
    count(*) FILTER (final_label = 'positive') AS positive,
    count(*) FILTER (final_label = 'neutral') AS neutral,
    count(*) FILTER (final_label = 'negative') AS negative,
    (positive - negative) / articles AS net_sentiment
FROM opinions
GROUP BY ticker, news_date
