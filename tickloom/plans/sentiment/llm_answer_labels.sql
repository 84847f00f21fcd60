WITH answers AS (
    SELECT
        request_id,
        CASE WHEN fetch_error IS NULL AND json_valid(body) THEN body::JSON END AS answer
    FROM llm_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
),
opinions AS (
    SELECT
        *, try_cast(regexp_extract(answer ->> '$.generation', '\{[^}]*\}') AS JSON) AS opinion
    FROM answers
),
judged AS (
    SELECT
        request_id,
        lower(trim(opinion ->> '$.sentiment', ' ')) AS sentiment,
        CASE WHEN json_exists(opinion, '$.confidence')
            THEN opinion -> '$.confidence' ELSE opinion -> '$.confidence_score' END AS stated,
        CASE
            WHEN json_type(answer, '$.generation') IS DISTINCT FROM 'VARCHAR' THEN 'no_text'
            WHEN opinion IS NULL THEN 'no_json'
            WHEN sentiment IN ('positive', 'neutral', 'negative') THEN 'ok'
            ELSE 'bad_label'
        END AS parse_state
    FROM opinions
)
SELECT
    request_id, parse_state,
    CASE WHEN parse_state = 'ok' THEN sentiment END AS label,
    CASE WHEN parse_state = 'ok'
            AND json_type(stated) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND try_cast(stated AS DOUBLE) BETWEEN 0 AND 1
        THEN try_cast(stated AS DOUBLE) END AS confidence
FROM judged
