-- uses: numeric_quotes
SELECT
    symbol, quote_date,
    count(*) AS quotes,
    count(*) FILTER (nse > bse) AS nse_higher,
    count(*) FILTER (bse > nse) AS bse_higher,
    avg(20000 * abs(nse - bse) / (nse + bse)) AS mean_spread_bps,
    max(20000 * abs(nse - bse) / (nse + bse)) AS max_spread_bps
FROM numeric_quotes
WHERE bse IS NOT NULL AND nse IS NOT NULL
GROUP BY symbol, quote_date
