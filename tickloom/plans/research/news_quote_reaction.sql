-- uses: ticker_mentions, numeric_quotes
WITH usable AS (SELECT symbol, quote_ts, nse FROM numeric_quotes WHERE nse IS NOT NULL),
nearest AS (
    SELECT
        news_id, ticker, retrieved_at,
        CASE WHEN earlier.quote_ts >= retrieved_at - INTERVAL 96 HOUR THEN earlier END AS earlier,
        CASE WHEN later.quote_ts <= retrieved_at + INTERVAL 96 HOUR THEN later END AS later
    FROM ticker_mentions
    ASOF LEFT JOIN usable AS earlier
        ON earlier.symbol = ticker AND retrieved_at >= earlier.quote_ts
    ASOF LEFT JOIN usable AS later
        ON later.symbol = ticker AND retrieved_at + INTERVAL 1 HOUR <= later.quote_ts
)
SELECT
    news_id, ticker, retrieved_at,
    earlier.quote_ts AS before_ts,
    earlier.nse AS before_price,
    later.quote_ts AS after_ts,
    later.nse AS after_price,
    later.nse / earlier.nse - 1 AS price_move
FROM nearest
