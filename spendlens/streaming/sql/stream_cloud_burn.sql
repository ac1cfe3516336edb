SELECT cost_center_id, date_trunc('month', invoice_date)::DATE AS "month",
       count(*) AS invoice_count, coalesce(sum(amount_gross), 0) AS cloud_spend,
       coalesce(sum(amount_gross) FILTER (contract_id IS NULL), 0) AS no_contract_spend
FROM invoices
WHERE lower(category) = 'cloud services' AND invoice_date IS NOT NULL
GROUP BY ALL
