SELECT *, 'stored' AS origin FROM invoices
UNION ALL
SELECT * EXCLUDE (submission_id, batch_id, submitted_at), 'inserted'
FROM invoice_inbox ANTI JOIN invoices USING (invoice_id)
WHERE invoice_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY invoice_id ORDER BY submission_id)
