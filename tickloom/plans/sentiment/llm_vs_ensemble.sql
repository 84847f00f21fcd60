-- uses: ensemble_verdict, llm_answer_labels
SELECT
    final_label AS ensemble_label,
    coalesce(label, 'unknown') AS llm_label,
    count(*) AS requests,
    count(analyst_label) AS labelled,
    count(*) FILTER (analyst_label = final_label) AS ensemble_right,
    count(*) FILTER (analyst_label = coalesce(label, 'unknown')) AS llm_right,
    avg(confidence) AS mean_llm_confidence
FROM (SELECT DISTINCT * FROM article_requests WHERE url <> '')
JOIN ensemble_verdict USING (request_id)
LEFT JOIN llm_answer_labels USING (request_id)
GROUP BY ensemble_label, llm_label
