-- uses: daily_returns
WITH days AS (
    SELECT
        coalesce(sector, 'unknown') AS sector,
        date,
        count(*) AS symbols,
        count(*) FILTER (daily_return > 0) AS advancers,
        count(*) FILTER (daily_return < 0) AS decliners,
        avg(daily_return) AS mean_return
    FROM daily_returns
    LEFT JOIN listings USING (symbol)
    WHERE daily_return IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM days
