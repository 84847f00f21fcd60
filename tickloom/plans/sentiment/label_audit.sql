-- uses: prediction_decode
WITH counted AS (
    SELECT model_name, raw_label, count(*) AS answers
    FROM prediction_decode
    WHERE error IS NULL
    GROUP BY ALL
),
recased AS (
    SELECT *, if(label_case = 'upper', upper(raw_label), lower(raw_label)) AS cased
    FROM counted
    JOIN classifiers USING (model_name)
)
SELECT
    model_name, raw_label, answers,
    coalesce(
        nullif(list_filter(label_map, lambda entry: entry.raw_label = cased)[1].std_label, ''),
        replace(cased, 'label_', '')
    ) AS label,
    label IN ('positive', 'neutral', 'negative') AS is_standard
FROM recased
