SELECT it_tower, count(*) AS invoice_count,
       coalesce(sum(i.amount_gross), 0) AS total_spend,
       coalesce(sum(i.amount_gross) FILTER (is_capex = 1), 0) AS capex_spend,
       coalesce(sum(i.amount_gross) FILTER (
           i.category IS NOT NULL AND lower(i.category) IS DISTINCT FROM lower(v.category)
       ), 0) AS review_spend,
       coalesce(sum(i.amount_gross) FILTER (vendor_id NOT IN (SELECT vendor_id FROM contracts)), 0)
           AS shadow_vendor_spend,
       coalesce(sum(i.amount_gross) FILTER (contract_id IS NULL), 0) AS no_contract_spend
FROM ${classified_spend}
JOIN invoices i USING (invoice_id)
JOIN it_vendors v USING (vendor_id)
GROUP BY it_tower
