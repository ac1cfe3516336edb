WITH burn AS (
    SELECT cost_center_id, sum(amount_gross) AS spent, nullif(count(amount_gross), 0) AS n,
           spent * n + spent * (12 - count(DISTINCT month(invoice_date))) AS estimate_times_n
    FROM invoices
    WHERE lower(category) = 'cloud services' AND year(invoice_date) = 2026
    GROUP BY cost_center_id
)
SELECT cost_center_id, department_name, budget_owner,
       annual_budget AS total_department_annual_budget, spent AS cloud_spent_ytd,
       round(((spent * 1000)::HUGEINT // n)::DECIMAL(28, 0) * 0.001, 2)
           AS current_monthly_burn_rate,
       round(((estimate_times_n * 1000)::HUGEINT // n)::DECIMAL(28, 0) * 0.001, 2)
           AS estimated_end_of_year_cost,
       if(estimate_times_n > annual_budget * n, '⚠️ ALARM: Overspend!', '✅ In Budget')
           AS budget_alert_status
FROM burn JOIN cost_centers USING (cost_center_id)
WHERE is_active = 1
