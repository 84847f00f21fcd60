-- uses: history_pairs
SELECT stock_name AS symbol, date, price, run_ts
FROM history_pairs
WHERE reason IS NULL AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY stock_name, date ORDER BY run_ts DESC, response_id DESC, pair_pos DESC
) = 1
