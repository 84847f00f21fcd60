-- uses: article_mentions
WITH daily AS (
    SELECT symbol, news_date, count(*) AS articles FROM article_mentions GROUP BY ALL
),
totals AS (
    SELECT timezone('UTC', retrieved_at)::DATE AS news_date, count(*) AS day_articles
    FROM news_registry
    GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(sum(earlier.articles), 0)::BIGINT AS prior_week_articles
    FROM daily AS today
    LEFT JOIN daily AS earlier
        ON earlier.symbol = today.symbol
        AND earlier.news_date BETWEEN today.news_date - 7 AND today.news_date - 1
    GROUP BY ALL
)
SELECT
    compared.*,
    articles / day_articles AS share_of_day,
    articles >= 3 AND 7 * articles > 3 * prior_week_articles AS is_spike
FROM compared
JOIN totals USING (news_date)
