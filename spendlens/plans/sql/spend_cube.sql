WITH booked AS (
    SELECT vendor_id, contract_id, amount_gross, year(invoice_date)::INTEGER AS "year", currency,
           v.category AS vendor_category, if(is_capex = 1, 'CapEx', 'OpEx') AS financial_category
    FROM invoices i
    JOIN it_vendors v USING (vendor_id)
    JOIN cost_centers c USING (cost_center_id)
)
SELECT grouping("year", vendor_category, financial_category, currency)::INTEGER AS rollup_mask,
       "year", vendor_category, financial_category, currency,
       count(*) AS invoice_count, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(sum(amount_gross), 0) AS total_spend,
       coalesce(sum(amount_gross) FILTER (contract_id IS NULL), 0) AS shadow_it_spend
FROM booked
GROUP BY CUBE ("year", vendor_category, financial_category, currency)
HAVING count(*) > 0
