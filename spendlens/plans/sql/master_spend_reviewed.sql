SELECT invoice_id, vendor_name,
       i.category || if(lower(i.category) = lower(v.category), '', ' (Review Required)')
           AS final_category,
       department_name, amount_gross, is_capex
FROM invoices i
JOIN it_vendors v USING (vendor_id)
JOIN cost_centers c USING (cost_center_id)
