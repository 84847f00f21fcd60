-- uses: keyword_matches
WITH matches AS (
    SELECT
        keyword, retrieved_at,
        count(symbol) OVER (PARTITION BY news_id, symbol) = 1 AS alone
    FROM keyword_matches
    JOIN news_registry USING (news_id)
)
SELECT
    keyword, symbol,
    count(retrieved_at) AS articles,
    count(*) FILTER (alone) AS sole_articles,
    max(retrieved_at) AS last_matched_at
FROM company_keywords
LEFT JOIN matches USING (keyword)
GROUP BY keyword, symbol
