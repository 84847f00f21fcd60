-- uses: daily_prices
WITH months AS (
    SELECT
        symbol,
        date_trunc('month', date) AS month_start,
        count(*)::INTEGER AS price_days,
        first(price ORDER BY date) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY date) AS close_price,
        avg(price) AS mean_price
    FROM daily_prices
    GROUP BY ALL
)
SELECT
    this.symbol,
    printf('%04d', year(this.month_start)) AS year,
    strftime(this.month_start, '%m') AS month,
    this.* EXCLUDE (symbol, month_start),
    this.close_price / earlier.close_price - 1 AS month_return
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.symbol = this.symbol AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
