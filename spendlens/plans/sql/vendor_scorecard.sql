WITH record AS (
    SELECT vendor_id, vendor_name, v.category, credit_score, count(invoice_id) AS handled,
           count(*) FILTER (lower(i.status) = 'disputed') AS disputes,
           sum(paid_date - due_date) AS delay, nullif(count(paid_date - due_date), 0) AS n
    FROM it_vendors v LEFT JOIN invoices i USING (vendor_id)
    GROUP BY ALL
)
SELECT vendor_id, vendor_name, category, credit_score AS vendor_internal_credit_score,
       handled AS total_invoices_handled,
       round((delay * 100 // n)::DECIMAL(28, 0) * 0.01, 1) AS avg_days_overdue,
       disputes AS disputed_invoices_count,
       CASE WHEN disputes > 2 THEN '🔴 Risk (Disputes/Sanctions)'
            WHEN delay / n > 10 THEN '🟡 Attention (Often delays)'
            ELSE '🟢 Stable'
       END AS relationship_health_status
FROM record
ORDER BY credit_score DESC NULLS LAST, vendor_id
