-- Starting from each article that is the earliest of both its keys, collect the keys in reach.
WITH RECURSIVE article_keys AS (
    SELECT news_id, row_number() OVER (ORDER BY retrieved_at, news_id) AS place, unnest([
        'address ' || nullif(regexp_extract(trim(link, E' \t\r\n'), '^[^?#]*'), ''),
        'headline ' || nullif(trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')), ''),
        'article ' || news_id
    ]) AS shared_key
    FROM news_registry
),
starts AS (
    SELECT place, any_value(news_id) AS story_id
    FROM (
        SELECT *, min(place) OVER (PARTITION BY shared_key) AS earliest
        FROM article_keys
        WHERE shared_key IS NOT NULL
    )
    GROUP BY place
    HAVING min(earliest) = place
),
reached AS (
    SELECT place, story_id, 'article ' || story_id AS shared_key FROM starts
    UNION
    SELECT reached.place, story_id, other.shared_key
    FROM reached
    JOIN article_keys AS via USING (shared_key)
    JOIN article_keys AS other USING (news_id)
),
members AS (
    SELECT news_id, arg_min(story_id, place) AS story_id
    FROM news_registry
    JOIN reached ON shared_key = 'article ' || news_id
    GROUP BY news_id
)
SELECT *, count(*) OVER (PARTITION BY story_id) AS story_size FROM members
