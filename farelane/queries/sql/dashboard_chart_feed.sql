WITH trips AS {{messages}},
hours AS (
    SELECT pickup_datetime_text[12:13] || ':00' AS label, count(*) AS trips
    FROM trips
    WHERE regexp_full_match(pickup_datetime_text[12:13], '[0-9]{2}')
    GROUP BY ALL
),
payments AS (
    SELECT payment_type, coalesce(name, 'Type ' || payment_type) AS label, count(*) AS trips
    FROM trips LEFT JOIN {{payment_names}} ON payment_type = code
    WHERE payment_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    'hourly' AS chart,
    coalesce(list(label ORDER BY label), []) AS labels,
    coalesce(list(trips ORDER BY label), []) AS counts
FROM hours
UNION ALL
SELECT
    'payments',
    coalesce(list(label ORDER BY trips DESC, payment_type), []),
    coalesce(list(trips ORDER BY trips DESC, payment_type), [])
FROM payments
