SELECT invoice_id, vendor_name, invoice_number, invoice_date, due_date, paid_date,
       payment_terms_days AS official_terms_days,
       (paid_date - invoice_date)::INTEGER AS real_days_to_pay,
       (paid_date - due_date)::INTEGER AS days_overdue,
       amount_gross,
       CASE WHEN paid_date > due_date THEN '⚠️ Delayed Payment (Risk of penalty)'
            WHEN real_days_to_pay + 10 < payment_terms_days THEN '💵 Fast Payment (Cash Freezing)'
            ELSE '✅ Optimal Cashflow'
       END AS cash_flow_efficiency
FROM invoices JOIN it_vendors USING (vendor_id)
WHERE lower(invoices.status) = 'paid' AND paid_date <= DATE '2026-06-15'
ORDER BY days_overdue DESC NULLS LAST, real_days_to_pay NULLS FIRST, invoice_id
