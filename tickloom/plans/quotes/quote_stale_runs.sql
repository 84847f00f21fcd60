-- uses: exchange_prices
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol, exchange ORDER BY quote_ts)
            - row_number() OVER (PARTITION BY symbol, exchange, price ORDER BY quote_ts) AS island
    FROM exchange_prices
)
SELECT
    symbol, exchange, min(quote_ts) AS first_ts, max(quote_ts) AS last_ts, count(*) AS quotes, price
FROM islands
GROUP BY symbol, exchange, price, island
HAVING count(*) >= 4
