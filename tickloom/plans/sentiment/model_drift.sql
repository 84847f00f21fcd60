-- uses: model_results
WITH weeks AS (
    SELECT
        model_name,
        date_trunc('week', timezone('UTC', requested_at))::DATE AS week_start,
        count(*) AS answers,
        count(*) FILTER (status = 'failed') AS failed,
        count(*) FILTER (label = 'positive') AS positive,
        count(*) FILTER (label = 'neutral') AS neutral,
        count(*) FILTER (label = 'negative') AS negative,
        count(*) FILTER (label NOT IN ('positive', 'neutral', 'negative')) AS unmapped,
        avg(score) AS mean_score,
        nullif(count(label), 0) AS n
    FROM model_results
    JOIN (SELECT DISTINCT request_id, requested_at FROM article_requests) USING (request_id)
    WHERE error IS DISTINCT FROM 'No response'
    GROUP BY model_name, week_start
)
SELECT
    this.* EXCLUDE (n),
    (
        abs(this.positive / this.n - earlier.positive / earlier.n)
        + abs(this.neutral / this.n - earlier.neutral / earlier.n)
        + abs(this.negative / this.n - earlier.negative / earlier.n)
        + abs(this.unmapped / this.n - earlier.unmapped / earlier.n)
    ) / 2 AS label_shift
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.model_name = this.model_name AND earlier.week_start = this.week_start - 7
