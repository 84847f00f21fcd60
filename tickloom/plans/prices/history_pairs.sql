-- Every [date, price] pair of every distinct response, or one row for a refused response.
WITH answers AS (
    SELECT DISTINCT
        response_id, stock_name, run_ts, status_code,
        CASE WHEN json_valid(body) THEN body::JSON END AS answer
    FROM history_responses
),
searched AS (
    SELECT
        *,
        list_filter(
            json_extract(answer, '$.datasets[*]'),
            lambda d: json_type(d, '$.metric') IS NULL OR (d ->> '$.metric') = 'Price'
        ) AS found
    FROM answers
),
judged AS (
    SELECT
        *,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'fetch_failed'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN len(found) = 0 THEN 'no_prices'
            WHEN json_type(found[1], '$.metric') IS NULL THEN 'bad_dataset'
            WHEN json_type(found[1], '$.values') IS DISTINCT FROM 'ARRAY' THEN 'bad_dataset'
            WHEN json_array_length(found[1], '$.values') = 0 THEN 'no_prices'
        END AS refusal,
        json_extract(found[1], '$.values[*]') AS pairs
    FROM searched
),
typed AS (
    SELECT
        response_id, stock_name, run_ts, pair_pos,
        CASE WHEN regexp_full_match(pair ->> '$[0]', '\d{4}-\d\d-\d\d')
                AND NOT starts_with(pair ->> '$[0]', '0000')
            THEN try_cast(pair ->> '$[0]' AS DATE) END AS date,
        CASE WHEN isfinite(try_cast(pair ->> '$[1]' AS DOUBLE))
            THEN try_cast(pair ->> '$[1]' AS DOUBLE) END AS price
    FROM (
        SELECT
            response_id, stock_name, run_ts,
            unnest(pairs) AS pair, generate_subscripts(pairs, 1) - 1 AS pair_pos
        FROM judged
        WHERE refusal IS NULL
    )
)
SELECT
    *, CASE WHEN date IS NULL THEN 'bad_date' WHEN price IS NULL THEN 'bad_price' END AS reason
FROM typed
UNION ALL
SELECT response_id, stock_name, run_ts, -1, NULL, NULL, refusal
FROM judged
WHERE refusal IS NOT NULL
