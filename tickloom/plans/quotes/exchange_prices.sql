-- One row per usable price.
-- uses: numeric_quotes
SELECT symbol, quote_ts, quote_date, 'BSE' AS exchange, bse AS price
FROM numeric_quotes
WHERE bse IS NOT NULL
UNION ALL
SELECT symbol, quote_ts, quote_date, 'NSE', nse
FROM numeric_quotes
WHERE nse IS NOT NULL
