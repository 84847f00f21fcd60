WITH split AS (
    SELECT
        news_id, retrieved_at,
        regexp_extract(
            trim(published_date, ' '),
            '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) '
                || '([+-]\d{4}|GMT)$',
            ['clock', 'zone']
        ) AS rfc,
        regexp_extract(
            trim(published_date, ' '),
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?([+-]\d\d:\d\d|Z|)$',
            ['clock', 'fraction', 'zone']
        ) AS iso
    FROM news_registry
),
parts AS (
    SELECT
        news_id, retrieved_at,
        CASE WHEN rfc.zone <> '' THEN 'rfc' WHEN iso.zone <> '' THEN 'iso' ELSE 'zoneless' END
            AS form,
        coalesce(
            try_strptime(rfc.clock, '%d %b %Y %H:%M:%S'),
            try_strptime(iso.clock, '%Y-%m-%dT%H:%M:%S')
        ) AS clock,
        rpad(iso.fraction, 6, '0')::BIGINT AS micros,
        coalesce(try_cast(replace(rfc.zone || iso.zone, ':', '') AS BIGINT), 0) AS hhmm
    FROM split
),
instants AS (
    SELECT
        *,
        CASE WHEN year(clock) > 0 AND abs(hhmm) <= 1800 AND abs(hhmm) % 100 < 60
            THEN epoch_us(clock) + micros - (hhmm // 100 * 60 + hhmm % 100) * 60000000
        END AS instant
    FROM parts
)
SELECT
    news_id,
    if(instant IS NULL, 'unreadable', form) AS date_form,
    make_timestamptz(instant) AS published_at,
    floor((epoch_us(retrieved_at) - instant) / 1000000)::BIGINT AS lag_seconds
FROM instants
