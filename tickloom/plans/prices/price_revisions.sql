-- uses: history_pairs
WITH per_run AS (
    SELECT stock_name AS symbol, date, run_ts, price
    FROM history_pairs
    WHERE reason IS NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY stock_name, date, run_ts ORDER BY response_id DESC, pair_pos DESC
    ) = 1
)
SELECT
    later.symbol, later.date, later.run_ts,
    earlier.run_ts AS previous_run_ts,
    earlier.price AS old_price,
    later.price AS new_price,
    later.price / earlier.price AS price_ratio
FROM per_run AS later
ASOF JOIN per_run AS earlier
    ON later.symbol = earlier.symbol AND later.date = earlier.date AND later.run_ts > earlier.run_ts
WHERE later.price <> earlier.price
