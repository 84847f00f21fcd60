-- Each ticker that an article names, once.
-- uses: article_mentions
SELECT DISTINCT news_id, regexp_replace(symbol, '\.NS$', '') AS ticker, retrieved_at, news_date
FROM article_mentions
