WITH labels AS (
    SELECT
        total_amount, stored.borough AS label, zones.borough AS zone_borough,
        lower(regexp_replace(label, '[\s\pZ]', '', 'g')) AS label_letters,
        lower(regexp_replace(zone_borough, '[\s\pZ]', '', 'g')) AS zone_letters
    FROM {{stored}} AS stored LEFT JOIN zones ON pickup_location_id = zone_id
)
SELECT
    zone_borough,
    CASE
        WHEN zone_borough IS NULL THEN 'unverifiable'
        WHEN label = zone_borough THEN 'correct'
        WHEN label_letters = zone_letters THEN 'misspelled'
        WHEN coalesce(label_letters, '') IN ('', 'unknown') THEN 'missing'
        ELSE 'wrong'
    END AS finding,
    count(*) AS trips,
    sum(total_amount)::DOUBLE AS revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY zone_borough) AS share_pct
FROM labels
GROUP BY zone_borough, finding
