-- uses: keyword_matches
WITH companies AS (
    SELECT news_id, list(symbol ORDER BY symbol NULLS FIRST) AS symbols
    FROM (SELECT DISTINCT news_id, symbol FROM keyword_matches)
    GROUP BY news_id
),
matched AS (
    SELECT news_id, list(keyword ORDER BY keyword) AS keywords FROM keyword_matches GROUP BY news_id
)
SELECT
    news_id, coalesce(symbols, []) AS related_companies, coalesce(keywords, []) AS matched_keywords
FROM news_registry
LEFT JOIN companies USING (news_id)
LEFT JOIN matched USING (news_id)
