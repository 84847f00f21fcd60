-- Every stored quote with its prices as numbers, or null where they are not usable.
SELECT
    symbol, quote_ts,
    timezone('UTC', quote_ts)::DATE AS quote_date,
    CASE WHEN regexp_full_match(bse_price, '\d+(\.\d+)?')
        THEN nullif(try_cast(bse_price AS DOUBLE), 0) END AS bse,
    CASE WHEN regexp_full_match(nse_price, '\d+(\.\d+)?')
        THEN nullif(try_cast(nse_price AS DOUBLE), 0) END AS nse
FROM quote_store
