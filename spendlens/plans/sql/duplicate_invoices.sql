SELECT later.invoice_id, min(earlier.invoice_id) AS original_invoice_id,
       vendor_id, invoice_date, amount_gross, upper(later.currency) AS currency,
       coalesce(bool_or(lower(later.invoice_number) = lower(nullif(earlier.invoice_number, ''))), false)
           AS same_number,
       coalesce(bool_or(lower(later.status) = 'paid' AND lower(earlier.status) = 'paid'), false)
           AS paid_twice
FROM invoices later JOIN invoices earlier USING (vendor_id, invoice_date, amount_gross)
WHERE earlier.invoice_id < later.invoice_id AND amount_gross <> 0
  AND upper(later.currency) = upper(earlier.currency)
  AND (lower(later.invoice_number) = lower(nullif(earlier.invoice_number, ''))
       OR later.cost_center_id = earlier.cost_center_id
          AND lower(later.description) = lower(nullif(earlier.description, '')))
GROUP BY ALL
