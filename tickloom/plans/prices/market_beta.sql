-- uses: market_returns
SELECT
    symbol,
    count(*)::INTEGER AS return_days,
    if(count(DISTINCT market_return) > 1, regr_slope(daily_return, market_return), NULL) AS beta,
    if(beta IS NULL, NULL, regr_intercept(daily_return, market_return)) AS alpha,
    CASE WHEN beta IS NOT NULL AND count(DISTINCT daily_return) > 1
        THEN corr(daily_return, market_return) ^ 2 END AS r_squared
FROM market_returns
GROUP BY symbol
HAVING count(*) >= 20
