-- uses: numeric_quotes
SELECT
    symbol,
    last(bse ORDER BY quote_ts) FILTER (bse IS NOT NULL) AS bse_price,
    max(quote_ts) FILTER (bse IS NOT NULL) AS bse_ts,
    last(nse ORDER BY quote_ts) FILTER (nse IS NOT NULL) AS nse_price,
    max(quote_ts) FILTER (nse IS NOT NULL) AS nse_ts,
    max(quote_ts) AS last_quote_ts,
    (epoch_us(max(max(quote_ts)) OVER ()) - epoch_us(max(quote_ts))) // 1000000 AS age_seconds
FROM numeric_quotes
GROUP BY symbol
