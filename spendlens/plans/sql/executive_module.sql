WITH risky AS (
    SELECT cost_center_id, sum(amount_gross) AS spend
    FROM invoices
    WHERE lower(status) IN ('paid', 'pending') AND year(invoice_date) = 2026
      AND vendor_id IN (SELECT vendor_id FROM ${vendor_scorecard} WHERE disputed_invoices_count > 2)
    GROUP BY ALL
), underused AS (
    SELECT cost_center_id,
           round(sum(annual_cost::DECIMAL(22, 2) * (100 - utilization_pct) * 0.01), 2) AS saving
    FROM software_licenses JOIN ${latest_snapshot} USING (license_id)
    WHERE is_active = 1 AND utilization_pct < 50
    GROUP BY ALL
), fleet AS (
    SELECT a.cost_center_id, sum(current_book_value) FILTER (e.is_active = 0) AS recovery,
           sum(purchase_price)
               FILTER (end_of_life_date BETWEEN DATE '2026-06-15' AND DATE '2027-06-15') AS due
    FROM hardware_assets a LEFT JOIN employees e ON employee_id = assigned_to_employee
    WHERE a.is_active = 1
    GROUP BY ALL
)
SELECT cost_center_id, actual_spend_ytd, remaining_budget, coalesce(spend, 0) AS risky_vendor_spend,
       coalesce(saving, 0) AS license_savings, coalesce(recovery, 0) AS hardware_recovery,
       coalesce(due, 0) AS refresh_cost
FROM ${budget_vs_actual}
LEFT JOIN risky USING (cost_center_id)
LEFT JOIN underused USING (cost_center_id)
LEFT JOIN fleet USING (cost_center_id)
