WITH agreements AS (
    SELECT vendor_id, count(*) AS running,
           sum(k.annual_value) FILTER (k.auto_renewal = 1) AS renewing,
           min(notice_deadline_date) FILTER (days_left_to_act >= 0) AS next_notice_deadline
    FROM ${notice_radar} JOIN contracts k USING (contract_id)
    GROUP BY ALL
), payments AS (
    SELECT vendor_id,
           count(*) FILTER (cash_flow_efficiency LIKE '%Delayed%') AS delayed,
           count(*) FILTER (cash_flow_efficiency LIKE '%Fast%') AS fast,
           count(*) FILTER (cash_flow_efficiency LIKE '%Optimal%') AS optimal
    FROM ${payment_timing} JOIN invoices USING (invoice_id)
    GROUP BY ALL
)
SELECT vendor_id, v.vendor_name, coalesce(total_spent_with_vendor, 0) AS paid_spend,
       coalesce(running, 0) AS running_contracts, coalesce(renewing, 0) AS auto_renewing_value,
       next_notice_deadline, coalesce(delayed, 0) AS delayed_count, coalesce(fast, 0) AS fast_count,
       coalesce(optimal, 0) AS optimal_count
FROM it_vendors v
LEFT JOIN ${vendor_concentration} USING (vendor_id)
LEFT JOIN agreements USING (vendor_id)
LEFT JOIN payments USING (vendor_id)
