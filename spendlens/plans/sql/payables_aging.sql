WITH unpaid AS (
    SELECT *, coalesce(DATE '2026-06-15' - due_date, 0) AS days_late
    FROM invoices
    WHERE invoice_date <= DATE '2026-06-15'
      AND (lower(status) IS DISTINCT FROM 'paid' OR paid_date > DATE '2026-06-15')
)
SELECT vendor_id, vendor_name, currency, count(*) AS open_invoices,
       coalesce(sum(amount_gross) FILTER (days_late <= 0), 0) AS not_yet_due,
       coalesce(sum(amount_gross) FILTER (days_late BETWEEN 1 AND 30), 0) AS late_1_to_30,
       coalesce(sum(amount_gross) FILTER (days_late BETWEEN 31 AND 90), 0) AS late_31_to_90,
       coalesce(sum(amount_gross) FILTER (days_late > 90), 0) AS late_over_90
FROM unpaid LEFT JOIN it_vendors USING (vendor_id)
GROUP BY ALL
