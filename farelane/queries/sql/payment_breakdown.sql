SELECT
    row_number() OVER (ORDER BY count(*) DESC, payment_type NULLS LAST)::INT AS place,
    payment_type,
    coalesce(name, 'Unknown') AS payment_method,
    count(*) AS trips,
    sum(total_amount)::DOUBLE AS revenue,
    avg(tip_amount) AS avg_tip
FROM {{stored}} LEFT JOIN {{payment_names}} ON payment_type = code
GROUP BY payment_type, name
