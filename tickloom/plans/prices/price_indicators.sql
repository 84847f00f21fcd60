-- uses: daily_returns
SELECT
    symbol, date, price,
    CASE WHEN count(*) OVER last_20 = 20 THEN avg(price) OVER last_20 END AS sma_20,
    CASE WHEN count(*) OVER last_50 = 50 THEN avg(price) OVER last_50 END AS sma_50,
    CASE WHEN count(daily_return) OVER last_20 = 20
        THEN stddev_samp(daily_return) OVER last_20 * sqrt(252) END AS volatility_20
FROM daily_returns
WINDOW
    last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
    last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
