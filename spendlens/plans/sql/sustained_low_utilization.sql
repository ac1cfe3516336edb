WITH daily AS (
    SELECT s.*
    FROM license_usage_log s JOIN software_licenses USING (license_id)
    WHERE is_active = 1 AND snapshot_date IS NOT NULL
    QUALIFY log_id = max(log_id) OVER (PARTITION BY license_id, snapshot_date)
), aged AS (
    SELECT *, rank() OVER (PARTITION BY license_id ORDER BY snapshot_date DESC) AS age FROM daily
), lows AS (
    SELECT *, age - rank() OVER (PARTITION BY license_id ORDER BY age) AS run
    FROM aged
    WHERE utilization_pct < 50
)
SELECT license_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshot_count, max(utilization_pct) AS peak_utilization_pct,
       min(age) = 1 AS ongoing
FROM lows
GROUP BY license_id, run
HAVING count(*) >= 3
