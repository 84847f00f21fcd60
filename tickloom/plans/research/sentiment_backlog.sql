-- uses: keyword_matches, named_requests
WITH tags AS (
    SELECT
        news_id, symbol,
        link AS url,
        first(keyword ORDER BY length(keyword) DESC, keyword) AS company
    FROM keyword_matches
    JOIN news_registry USING (news_id)
    WHERE symbol IS NOT NULL
    GROUP BY news_id, symbol, link
)
SELECT * FROM tags ANTI JOIN named_requests USING (url, symbol)
