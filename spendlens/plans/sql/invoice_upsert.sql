SELECT *, 'stored' AS origin FROM invoices ANTI JOIN invoice_inbox USING (invoice_id)
UNION ALL
SELECT * EXCLUDE (submission_id, batch_id, submitted_at),
       if(invoice_id IN (SELECT invoice_id FROM invoices), 'updated', 'inserted')
FROM invoice_inbox
WHERE invoice_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_id ORDER BY submitted_at DESC, submission_id DESC
)
