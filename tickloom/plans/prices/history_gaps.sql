-- uses: daily_prices
WITH steps AS (
    SELECT
        symbol, date, price,
        lag(date) OVER by_date AS date_before,
        lag(price) OVER by_date AS price_before
    FROM daily_prices
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    symbol,
    min(trading.day) AS first_missing,
    max(trading.day) AS last_missing,
    count(*)::INTEGER AS missing_days,
    price_before,
    price AS price_after
FROM steps
JOIN (SELECT DISTINCT date AS day FROM daily_prices) AS trading
    ON trading.day > date_before AND trading.day < date
GROUP BY symbol, date, price_before, price
