SELECT it_tower, cost_type, financial_category,
       sum(amount_gross) AS total_spend_pln, count(*) AS transaction_count
FROM ${classified_spend}
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1, 2, 3
