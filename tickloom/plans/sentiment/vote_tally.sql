-- uses: model_results
SELECT
    request_id, label,
    count(*)::INTEGER AS votes,
    list_reduce(list(score ORDER BY model_ord), lambda total, s: total + s) / count(*)
        AS mean_score,
    arg_min(model_name, model_ord) AS first_voter,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, min(model_ord)) = 1
        AS is_winner
FROM model_results
WHERE status = 'success'
GROUP BY request_id, label
