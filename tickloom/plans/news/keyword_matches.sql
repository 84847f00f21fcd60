-- A marker is put on both sides of every non-word character, and at both ends, of text and
-- keyword alike. The marked keyword is then found only where it has a boundary on each side.
WITH contents AS MATERIALIZED (
    SELECT news_id, '¦' || regexp_replace(
        lower(title || ' ' || description), '([^\p{L}\p{N}_])', '¦\1¦', 'g'
    ) || '¦' AS content
    FROM news_registry
),
phrases AS MATERIALIZED (
    SELECT *, '¦' || regexp_replace(
        lower(keyword), '([^\p{L}\p{N}_])', '¦\1¦', 'g'
    ) || '¦' AS phrase
    FROM company_keywords
    WHERE keyword <> ''
)
SELECT news_id, keyword, symbol FROM contents JOIN phrases ON contains(content, phrase)
