WITH points AS (
    FROM license_usage_log
    WHERE seats_active IS NOT NULL AND snapshot_date <= DATE '2026-06-15'
    QUALIFY log_id = max(log_id) OVER (PARTITION BY license_id, snapshot_date)
)
SELECT license_id, renewal_date, l.seats_purchased, count(*) AS point_count,
       greatest(regr_intercept(seats_active, snapshot_date - renewal_date), 1) AS predicted_seats
FROM software_licenses l JOIN points USING (license_id)
WHERE is_active = 1 AND renewal_date >= DATE '2026-06-15'
GROUP BY ALL
HAVING count(*) >= 3
