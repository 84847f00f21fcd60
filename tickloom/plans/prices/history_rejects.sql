-- uses: history_pairs
SELECT response_id, pair_pos::INTEGER AS pair_pos, stock_name, reason
FROM history_pairs
WHERE reason IS NOT NULL
