-- uses: daily_returns, company_sentiment_daily
WITH observed AS (
    SELECT symbol, net_sentiment AS x, daily_return AS y, date - news_date AS days_later
    FROM company_sentiment_daily
    ASOF JOIN daily_returns ON symbol = ticker AND news_date < date
)
SELECT
    coalesce(sector, 'unknown') AS sector,
    count(*) AS observations,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ^ 2 END AS r_squared
FROM observed
LEFT JOIN listings USING (symbol)
WHERE days_later <= 5 AND y IS NOT NULL
GROUP BY 1
HAVING count(*) >= 10
