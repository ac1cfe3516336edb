SELECT batch_id, count(*) AS row_count, count(v.error_message) AS failing_rows,
       failing_rows = 0 AS committed,
       min(submission_id) FILTER (NOT accepted) AS first_failing_id,
       arg_min(v.error_message, submission_id) FILTER (NOT accepted) AS error_message
FROM (SELECT DISTINCT * FROM ${validate_invoices}) v
JOIN (SELECT DISTINCT submission_id, batch_id FROM invoice_inbox) USING (submission_id)
GROUP BY batch_id
