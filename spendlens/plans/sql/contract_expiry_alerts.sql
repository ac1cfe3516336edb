SELECT contract_id, budget_owner, department_name, vendor_name, contract_name, end_date,
       notice_period_days, end_date - notice_period_days AS notice_deadline_date,
       (notice_deadline_date - DATE '2026-06-15')::INTEGER AS days_until_deadline,
       CASE WHEN days_until_deadline = 0 THEN '🔴 CRITICAL: Deadline is TODAY!'
            WHEN days_until_deadline <= 14 THEN '⚠️ URGENT: Deadline is in 2 weeks'
            ELSE 'ℹ️ WARNING: Deadling is in 1 month'
       END AS alert_severity
FROM contracts k
JOIN it_vendors v USING (vendor_id)
JOIN cost_centers c USING (cost_center_id)
WHERE lower(k.status) = 'active' AND days_until_deadline BETWEEN 0 AND 30
