-- uses: quote_ingest
WITH polled AS (SELECT * EXCLUDE (error) FROM quote_ingest WHERE error IS NULL)
SELECT * FROM polled
UNION ALL
SELECT symbol, quote_ts, bse_price, nse_price, last_updated
FROM quote_store
ANTI JOIN polled USING (symbol, quote_ts)
