-- uses: market_returns, company_sentiment_daily
WITH days AS (
    SELECT
        symbol, date,
        daily_return - market_return AS excess,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
    FROM market_returns
),
news_days AS (
    SELECT if(net_sentiment > 0, 'positive', 'negative') AS direction, symbol, n
    FROM company_sentiment_daily
    ASOF JOIN days ON symbol = ticker AND news_date <= date
    WHERE net_sentiment <> 0
),
offsets AS (
    SELECT
        direction,
        (days.n - news_days.n)::INTEGER AS day_offset,
        count(*) AS events,
        avg(excess) AS mean_excess
    FROM news_days
    JOIN days USING (symbol)
    WHERE days.n - news_days.n BETWEEN -3 AND 5
    GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY direction ORDER BY day_offset) AS cumulative_excess
FROM offsets
