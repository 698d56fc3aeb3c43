WITH ingested AS (FROM {{identified}} WHERE dolocationid IS NOT NULL AND payment_type IS NOT NULL),
gate AS (
    SELECT
        'gate' AS section,
        count(*) AS trips,
        coalesce(100 * (count(total_amount) - count(*) FILTER (fare_amount < 0)) / nullif(count(*), 0), 0) AS score,
        if(score >= 95, 'pass', 'fail') AS label
    FROM ingested
),
sections AS (
    FROM gate
    UNION ALL BY NAME
    SELECT
        'summary' AS section, count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_fare,
        avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip
    FROM ingested
    UNION ALL BY NAME
    SELECT
        'payment' AS section, payment_type AS code, count(*) AS trips, sum(total_amount) AS revenue,
        coalesce(name, if(payment_type = 5, 'Unknown', 'Type ' || payment_type)) AS label
    FROM ingested LEFT JOIN {{payment_names}} AS names ON payment_type = names.code
    GROUP BY payment_type, name
    UNION ALL BY NAME
    SELECT
        'zone' AS section, pulocationid AS code, count(*) AS trips,
        row_number() OVER (ORDER BY count(*) DESC, pulocationid)::VARCHAR AS label
    FROM ingested
    GROUP BY pulocationid
    QUALIFY label::INT <= 5
    UNION ALL BY NAME
    SELECT 'hourly' AS section, hour(tpep_pickup_datetime) AS code, count(*) AS trips FROM ingested GROUP BY code
)
SELECT section, code, label, trips, score, revenue, avg_fare, avg_distance, avg_tip
FROM sections
WHERE section = 'gate' OR (SELECT label = 'pass' FROM gate)
