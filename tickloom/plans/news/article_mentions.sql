-- Each listed company that an article names, once.
-- uses: keyword_matches
SELECT DISTINCT
    news_id, symbol, retrieved_at, timezone('UTC', retrieved_at)::DATE AS news_date
FROM keyword_matches
JOIN news_registry USING (news_id)
WHERE symbol IS NOT NULL
