WITH amounts AS (
    SELECT
        source_file, vendorid,
        round(COLUMNS('^(.*_amount|extra|mta_tax|.*_surcharge|airport_fee)$')::DECIMAL(24, 6), 2) AS "\1"
    FROM {{meter}}
),
judged AS (
    SELECT
        source_file, vendorid,
        total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge) AS rest,
        abs(rest - coalesce(congestion_surcharge, 0) - coalesce(airport_fee, 0)) AS gap,
        CASE
            WHEN rest IS NULL THEN 'incomplete'
            WHEN abs(rest) <= 0.10 THEN 'matches_basic'
            WHEN gap <= 0.10 THEN 'matches_with_fees'
            ELSE 'unexplained'
        END AS outcome
    FROM amounts
)
SELECT
    source_file, vendorid, outcome, count(*) AS trips,
    (sum(gap) FILTER (outcome = 'unexplained'))::DOUBLE AS gap_amount
FROM judged
GROUP BY ALL
