WITH history AS (
    SELECT license_id, sum(seats_active) AS seats, count(*)::HUGEINT AS n, min(seats_active) AS low
    FROM license_usage_log
    WHERE seats_active IS NOT NULL
    GROUP BY ALL
)
SELECT license_id, product_name, seats_purchased,
       round((seats * 10 // n)::DECIMAL(28, 0) * 0.1)::BIGINT AS avg_active_seats,
       seats_purchased::BIGINT - low AS max_unused_seats,
       round((seats * 100000 // nullif(n * seats_purchased, 0))::DECIMAL(28, 0) * 0.001, 2)
           AS utilization_pct
FROM software_licenses JOIN history USING (license_id)
WHERE seats_purchased <> 0 AND utilization_pct < 80
