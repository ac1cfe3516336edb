WITH loaded AS (
    FROM taxonomy_entries
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY lower(invoice_category))
)
SELECT coalesce(t.it_tower, 'Other/Unclassified') AS it_tower,
       coalesce(t.it_service, 'Other Services') AS it_service,
       coalesce(t.cost_type, 'Run') AS cost_type,
       count(*) AS transaction_count, sum(amount_gross) AS total_spend
FROM ${classified_spend} LEFT JOIN loaded t ON lower(invoice_category) = lower(raw_category)
GROUP BY 1, 2, 3
