SELECT
    row_number() OVER (ORDER BY count(*) DESC, pulocationid NULLS LAST)::INT AS place,
    pulocationid AS zone_id, zone_name,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{clean}} LEFT JOIN zones ON pulocationid = zones.zone_id
GROUP BY pulocationid, zone_name
QUALIFY place <= 5
