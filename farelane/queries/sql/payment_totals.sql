SELECT
    row_number() OVER (ORDER BY trips DESC, figures.payment_type NULLS LAST)::INT AS place,
    coalesce(payment_type::VARCHAR, 'Unknown') AS payment_type, trips, revenue
FROM {{displayed_figures}} AS figures
WHERE section = 'payment'
