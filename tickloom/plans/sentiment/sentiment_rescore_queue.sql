-- Hold the vote again for every label that the failed classifiers could have chosen.
-- uses: article_fetch, model_results, ensemble_verdict
WITH choices AS (
    SELECT DISTINCT request_id, coalesce('voted ' || label, 'any other') AS choice
    FROM model_results
),
replays AS (
    SELECT request_id, choice, coalesce('voted ' || label, choice) AS winner
    FROM choices
    JOIN model_results USING (request_id)
    GROUP BY request_id, choice, winner
    QUALIFY row_number() OVER (
        PARTITION BY request_id, choice ORDER BY count(*) DESC, min(model_ord)
    ) = 1
),
failures AS (
    SELECT request_id, list(model_name ORDER BY model_ord) AS failed_models
    FROM model_results
    WHERE status = 'failed'
    GROUP BY request_id
)
SELECT
    request_id, url, final_label, failed_models,
    bool_or(winner <> 'voted ' || final_label) AS could_change
FROM article_fetch
JOIN ensemble_verdict USING (request_id)
JOIN failures USING (request_id)
JOIN replays USING (request_id)
WHERE outcome = 'ok'
GROUP BY ALL
