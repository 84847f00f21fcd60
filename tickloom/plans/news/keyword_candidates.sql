-- uses: keyword_matches
WITH untagged AS (
    SELECT news_id, title, count(*) OVER () AS untagged_articles
    FROM news_registry
    ANTI JOIN keyword_matches USING (news_id)
),
title_words AS (
    SELECT *, unnest(regexp_extract_all(title, '[\p{L}\p{N}_]+')) AS written FROM untagged
)
SELECT lower(written) AS word, count(DISTINCT news_id) AS articles, untagged_articles
FROM title_words
WHERE length(written) >= 3 AND regexp_matches(written, '^\p{Lu}')
GROUP BY word, untagged_articles
HAVING 500 * articles >= untagged_articles
