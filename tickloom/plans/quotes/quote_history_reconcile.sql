-- uses: numeric_quotes, daily_prices
WITH closes AS (
    SELECT
        symbol, quote_date,
        coalesce(
            last(nse ORDER BY quote_ts) FILTER (nse IS NOT NULL),
            last(bse ORDER BY quote_ts) FILTER (bse IS NOT NULL)
        ) AS quote_price
    FROM numeric_quotes
    GROUP BY symbol, quote_date
)
SELECT
    closes.*,
    price AS history_price,
    quote_price / price - 1 AS deviation,
    CASE
        WHEN quote_price IS NULL THEN 'no_quote'
        WHEN price IS NULL THEN 'no_history'
        WHEN abs(deviation) > 0.01 THEN 'mismatch'
        ELSE 'match'
    END AS outcome
FROM closes
LEFT JOIN daily_prices ON daily_prices.symbol = closes.symbol AND date = quote_date
