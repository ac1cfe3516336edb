SELECT DISTINCT submission_id, invoice_id, cost_center_id, amount_gross, accepted, error_message
FROM ${validate_invoices}
