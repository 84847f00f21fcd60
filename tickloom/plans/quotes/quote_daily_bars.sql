-- uses: exchange_prices
WITH weighted AS (
    SELECT
        *,
        epoch_us(lead(quote_ts) OVER (PARTITION BY symbol, exchange, quote_date ORDER BY quote_ts))
            - epoch_us(quote_ts) AS micros
    FROM exchange_prices
)
SELECT
    symbol, exchange, quote_date,
    count(*) AS quotes,
    first(price ORDER BY quote_ts) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY quote_ts) AS close_price,
    if(count(*) = 1, max(price), sum(price * micros) / sum(micros)) AS time_weighted_price
FROM weighted
GROUP BY symbol, exchange, quote_date
