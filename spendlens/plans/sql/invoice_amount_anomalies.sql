WITH bills AS (
    SELECT *, upper(trim(currency, ' ')) AS code, date_trunc('month', invoice_date) AS month
    FROM invoices
    WHERE amount_gross > 0
), usual AS (
    SELECT own.vendor_id, own.code, own.month, count(*) AS history_count,
           list_sort(list(earlier.amount_gross))[(count(*) + 1) // 2] AS usual_amount
    FROM (SELECT DISTINCT vendor_id, code, month FROM bills) own
    JOIN bills earlier USING (vendor_id, code)
    WHERE date_diff('month', earlier.month, own.month) BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
)
SELECT invoice_id, vendor_id, cost_center_id, invoice_date, currency, amount_gross,
       history_count, usual_amount, amount_gross - usual_amount AS excess_amount
FROM bills JOIN usual USING (vendor_id, code, month)
WHERE history_count >= 10 AND amount_gross > 10 * usual_amount
