-- uses: vote_tally
WITH winners AS (
    SELECT *, sum(votes) OVER (PARTITION BY request_id) AS all_votes
    FROM vote_tally
    QUALIFY is_winner
)
SELECT
    request_id,
    coalesce(all_votes, 0)::INTEGER AS votes,
    coalesce(winners.votes, 0) AS winner_votes,
    coalesce(label, 'unknown') AS final_label,
    printf('%.4f', coalesce(mean_score, 0))::DOUBLE AS final_score,
    CASE
        WHEN mean_score > 0.9 THEN 'very high confidence'
        WHEN mean_score > 0.7 THEN 'high confidence'
        WHEN mean_score > 0.5 THEN 'moderate confidence'
        ELSE 'low confidence'
    END AS final_confidence
FROM (SELECT DISTINCT request_id FROM article_requests)
LEFT JOIN winners USING (request_id)
