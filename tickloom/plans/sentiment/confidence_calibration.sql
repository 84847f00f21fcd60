-- uses: model_results, ensemble_verdict
WITH predictions AS (
    SELECT request_id, 'model:' || model_name AS predictor, label, score, confidence
    FROM model_results
    WHERE status = 'success'
    UNION ALL
    SELECT request_id, 'ensemble', final_label, final_score, final_confidence
    FROM ensemble_verdict
    WHERE votes > 0
)
SELECT
    predictor, confidence,
    count(*) AS predictions,
    count(*) FILTER (label = analyst_label) AS correct,
    avg((label = analyst_label)::INTEGER) AS accuracy,
    avg(score) AS mean_score
FROM predictions
JOIN (SELECT DISTINCT request_id, analyst_label FROM article_requests) USING (request_id)
WHERE analyst_label IN ('positive', 'neutral', 'negative')
GROUP BY predictor, confidence
