WITH owned AS (
    SELECT invoice_date, amount_gross, budget_owner
    FROM invoices i
    LEFT JOIN cost_center_changes c
           ON c.cost_center_id = i.cost_center_id
          AND make_timestamp(epoch_us(changed_at))::DATE <= invoice_date
    WHERE invoice_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT budget_owner, year(invoice_date)::INTEGER AS "year", count(*) AS invoice_count,
       coalesce(sum(amount_gross), 0) AS total_spend
FROM owned
GROUP BY ALL
