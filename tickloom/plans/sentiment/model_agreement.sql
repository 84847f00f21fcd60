-- uses: model_results
WITH pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b
    FROM classifiers AS a
    JOIN classifiers AS b ON a.model_ord < b.model_ord
),
answered AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.label AS label_a, b.label AS label_b
    FROM model_results AS a
    JOIN model_results AS b USING (request_id)
    WHERE a.status = 'success' AND b.status = 'success'
),
counts AS (
    SELECT model_a, model_b, count(*) AS n, count(*) FILTER (label_a = label_b) AS equal
    FROM answered
    GROUP BY ALL
),
by_chance AS (
    SELECT model_a, model_b, sum(a.n * b.n) AS coincidences
    FROM (SELECT model_a, model_b, label_a AS label, count(*) AS n FROM answered GROUP BY ALL) AS a
    JOIN (SELECT model_a, model_b, label_b AS label, count(*) AS n FROM answered GROUP BY ALL) AS b
        USING (model_a, model_b, label)
    GROUP BY ALL
),
rates AS (
    SELECT *, equal / n AS agreement, coalesce(coincidences, 0) / (n * n) AS chance
    FROM pairs
    LEFT JOIN counts USING (model_a, model_b)
    LEFT JOIN by_chance USING (model_a, model_b)
)
SELECT
    model_a, model_b,
    coalesce(n, 0) AS both_answered,
    coalesce(equal, 0) AS agreed,
    agreement,
    (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM rates
