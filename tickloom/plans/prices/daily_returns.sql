-- uses: daily_prices
WITH measured AS (
    SELECT
        symbol, date, price,
        price / lag(price) OVER by_date - 1 AS daily_return,
        price / first_value(price) OVER by_date AS growth,
        max(price) OVER by_date AS peak_price
    FROM daily_prices
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    *,
    min(date) OVER (PARTITION BY symbol, peak_price) AS peak_date,
    1 - price / peak_price AS drawdown
FROM measured
