-- Every known return beside the mean of all returns of its date.
-- uses: daily_returns
SELECT symbol, date, daily_return, avg(daily_return) OVER (PARTITION BY date) AS market_return
FROM daily_returns
WHERE daily_return IS NOT NULL
