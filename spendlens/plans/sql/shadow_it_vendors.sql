SELECT vendor_id, vendor_name, it_vendors.category AS vendor_category,
       count(*) AS total_invoices, sum(amount_gross) AS unauthorized_spend_pln
FROM invoices JOIN it_vendors USING (vendor_id)
WHERE vendor_id NOT IN (SELECT vendor_id FROM contracts)
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1
