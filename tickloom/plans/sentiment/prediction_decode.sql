WITH answers AS (
    SELECT DISTINCT
        response_id, request_id, model_name, status_code, body,
        CASE WHEN json_valid(body) THEN body::JSON END AS answer
    FROM model_responses
),
listed AS (
    SELECT
        *,
        CASE
            WHEN json_type(answer, '$[0]') = 'ARRAY' THEN json_extract(answer, '$[0][*]')
            WHEN json_exists(answer, '$.label') THEN [answer]
            ELSE json_extract(answer, '$[*]')
        END AS predictions
    FROM answers
),
scored AS (
    SELECT
        *,
        list_transform(
            predictions,
            lambda p: CASE WHEN json_type(p, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(p ->> '$.score' AS DOUBLE) END
        ) AS scores
    FROM listed
),
judged AS (
    SELECT
        *,
        predictions[list_position(scores, list_max(scores))] AS best,
        CASE
            WHEN status_code IS NULL OR status_code >= 400 THEN 'Call failed'
            WHEN answer IS NULL THEN 'Invalid JSON'
            WHEN len(predictions) = 0 THEN 'Unexpected response structure'
            WHEN list_count(scores) < len(scores) THEN 'Bad prediction'
            WHEN json_type(best, '$.label') IS DISTINCT FROM 'VARCHAR' THEN 'Bad prediction'
        END AS error
    FROM scored
)
SELECT
    response_id, request_id, model_name,
    CASE WHEN error IS NULL THEN best ->> '$.label' END AS raw_label,
    CASE WHEN error IS NULL THEN list_max(scores) END AS raw_score,
    error,
    CASE WHEN error = 'Unexpected response structure' THEN body END AS raw_response
FROM judged
