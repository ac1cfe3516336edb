SELECT count(*) AS total_invoices,
       sum(amount_gross) AS total_spend_gross,
       round((((sum(amount_gross)) * 1000000000)::HUGEINT
              // nullif(((count(amount_gross)) * 100)::HUGEINT, 0))::DECIMAL(28, 0) * 0.0000001, 6)
           AS avg_invoice_value,
       min(invoice_date) AS data_from,
       max(invoice_date) AS data_to
FROM invoices
