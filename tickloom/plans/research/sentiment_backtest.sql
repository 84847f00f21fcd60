-- uses: daily_returns, company_sentiment_daily
WITH signals AS (
    SELECT
        lead(date) OVER by_date AS end_date,
        lead(daily_return) OVER by_date AS next_return,
        (
            SELECT sign(sum(positive - negative))
            FROM company_sentiment_daily
            WHERE ticker = symbol AND news_date BETWEEN date - 7 AND date - 1
        ) AS side
    FROM daily_returns
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
), strategy AS (
    SELECT
        end_date AS date,
        count(*) FILTER (side > 0) AS longs,
        count(*) FILTER (side < 0) AS shorts,
        avg(side * next_return) AS strategy_return
    FROM signals
    WHERE side != 0 AND end_date IS NOT NULL
    GROUP BY end_date
), market AS (
    SELECT date, avg(daily_return) AS market_return FROM daily_returns GROUP BY date
)
SELECT
    *,
    product(1 + strategy_return) OVER (ORDER BY date) AS strategy_value,
    product(1 + market_return) OVER (ORDER BY date) AS market_value
FROM strategy
JOIN market USING (date)
