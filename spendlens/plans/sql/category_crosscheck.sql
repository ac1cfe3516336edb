SELECT invoices.category AS invoice_cat, it_vendors.category AS vendor_cat, count(*) AS record_count
FROM invoices JOIN it_vendors USING (vendor_id)
GROUP BY ALL
