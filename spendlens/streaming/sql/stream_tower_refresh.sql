WITH merged AS ${invoice_upsert}
SELECT it_tower, count(*) AS transaction_count, coalesce(sum(amount_gross), 0) AS total_spend
FROM (WITH invoices AS (FROM merged) FROM ${classified_spend})
GROUP BY ALL
