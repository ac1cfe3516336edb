WITH paid AS (
    SELECT vendor_id, count(*) AS n, sum(amount_gross) AS spend, sum(spend) OVER () AS whole
    FROM invoices
    WHERE lower(status) = 'paid'
    GROUP BY vendor_id
)
SELECT vendor_id, vendor_name, category AS vendor_category, preferred AS is_preferred_vendor,
       spend AS total_spent_with_vendor,
       round(((spend * 10000000)::HUGEINT
              // nullif((whole * 100)::HUGEINT, 0))::DECIMAL(28, 0) * 0.001, 2)
           AS share_of_total_it_spend,
       n AS total_invoices_count
FROM paid JOIN it_vendors USING (vendor_id)
ORDER BY spend DESC NULLS LAST, vendor_id
