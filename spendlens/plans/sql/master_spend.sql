SELECT invoice_id, invoice_date, vendor_name, v.category AS vendor_category, department_name,
       budget_owner, amount_gross, currency,
       if(is_capex = 1, 'Capital Expenditure (CapEx)', 'Operating Expenditure (OpEx)')
           AS financial_type,
       i.status AS payment_status
FROM invoices i
JOIN it_vendors v USING (vendor_id)
JOIN cost_centers c USING (cost_center_id)
