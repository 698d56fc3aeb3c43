SELECT
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' ELSE 'Other' END AS payment_group,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{clean}}
GROUP BY payment_group
