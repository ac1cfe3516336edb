WITH running AS (
    SELECT cost_center_id, budget_owner, annual_budget, invoice_id,
           sum(amount_gross) OVER (PARTITION BY cost_center_id ORDER BY invoice_id)
               AS spend_at_alert
    FROM invoices JOIN cost_centers USING (cost_center_id)
    WHERE is_active = 1 AND year(invoice_date) = 2026 AND lower(status) IN ('paid', 'pending')
      AND amount_gross IS NOT NULL
)
SELECT *
FROM running
WHERE spend_at_alert > annual_budget
QUALIFY invoice_id = min(invoice_id) OVER (PARTITION BY cost_center_id)
