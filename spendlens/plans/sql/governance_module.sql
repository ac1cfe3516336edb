WITH daily AS (
    SELECT DATE '2026-06-01' + unnest(range(15))::INTEGER AS alert_date, cost_center_id,
           budget_owner, annual_value, end_date - notice_period_days AS deadline
    FROM contracts k
    JOIN it_vendors v USING (vendor_id)
    JOIN cost_centers c USING (cost_center_id)
    WHERE lower(k.status) = 'active'
)
SELECT alert_date, cost_center_id, budget_owner,
       count(*) FILTER (deadline = alert_date) AS critical_count,
       count(*) FILTER (deadline - alert_date BETWEEN 1 AND 14) AS urgent_count,
       count(*) FILTER (deadline - alert_date >= 15) AS warning_count,
       coalesce(sum(annual_value), 0) AS annual_value_at_stake
FROM daily
WHERE deadline - alert_date BETWEEN 0 AND 30
GROUP BY ALL
