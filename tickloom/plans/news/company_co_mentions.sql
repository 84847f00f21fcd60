-- uses: article_mentions
WITH counted AS (
    SELECT news_id, symbol, count(*) OVER (PARTITION BY symbol) AS articles FROM article_mentions
)
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS together,
    a.articles AS articles_a,
    b.articles AS articles_b,
    count(*) * (SELECT count(*) FROM news_registry) / (a.articles * b.articles) AS lift
FROM counted AS a
JOIN counted AS b ON a.news_id = b.news_id AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.articles, b.articles
