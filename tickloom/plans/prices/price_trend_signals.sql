-- uses: daily_prices
WITH RECURSIVE numbered AS (
    SELECT symbol, date, price, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
    FROM daily_prices
),
averages AS (
    SELECT symbol, date, n, price AS ema_12, price AS ema_26, 0::DOUBLE AS signal_line
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT symbol, date, n, fast, slow, signal_line + 2 / 10 * (fast - slow - signal_line)
    FROM (
        SELECT
            today.symbol, today.date, today.n, signal_line,
            ema_12 + 2 / 13 * (price - ema_12) AS fast,
            ema_26 + 2 / 27 * (price - ema_26) AS slow
        FROM averages
        JOIN numbered AS today ON today.symbol = averages.symbol AND today.n = averages.n + 1
    )
),
leads AS (
    SELECT *, ema_12 - ema_26 AS macd, ema_12 - ema_26 - signal_line AS ahead FROM averages
)
SELECT
    symbol, date, ema_12, ema_26, macd, signal_line,
    CASE
        WHEN ahead > 0 AND lag(ahead) OVER by_date < 0 THEN 'up'
        WHEN ahead < 0 AND lag(ahead) OVER by_date > 0 THEN 'down'
    END AS crossing
FROM leads
WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
