WITH RECURSIVE cells AS (
    SELECT
        floor(512 * pickup_latitude)::BIGINT AS y, floor(512 * pickup_longitude)::BIGINT AS x,
        count(*) AS pickups, sum(pickup_latitude) AS latitudes, sum(pickup_longitude) AS longitudes
    FROM {{geo}}
    WHERE pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.7
    GROUP BY y, x
    QUALIFY count(*) >= 2 AND 5000 * count(*) >= sum(count(*)) OVER ()
),
neighbours AS (
    SELECT y, x, y + step // 3 - 1 AS next_y, x + step % 3 - 1 AS next_x
    FROM (SELECT y, x, unnest(range(9)) AS step FROM cells)
    WHERE (next_y, next_x) IN (SELECT (y, x) FROM cells)
),
reached AS (
    SELECT y, x, [y, x] AS origin FROM cells
    UNION
    SELECT next_y, next_x, origin FROM reached JOIN neighbours USING (y, x) WHERE origin < [next_y, next_x]
)
SELECT
    first_cell[1] AS cell_y, first_cell[2] AS cell_x, count(*) AS cells, sum(pickups)::BIGINT AS pickups,
    sum(latitudes) / sum(pickups) AS center_latitude, sum(longitudes) / sum(pickups) AS center_longitude
FROM cells JOIN (SELECT y, x, min(origin) AS first_cell FROM reached GROUP BY y, x) USING (y, x)
GROUP BY first_cell
