WITH commitments AS (
    SELECT cost_center_id, count(*) AS n,
           sum(commitment_balance) FILTER (commitment_balance > 0) AS unmet
    FROM ${commitment_tracking} JOIN contracts USING (contract_id)
    GROUP BY ALL
), untagged AS (
    SELECT cost_center_id, count(*) AS n, sum(amount_gross) AS spend
    FROM invoices SEMI JOIN ${untagged_costs} USING (invoice_id)
    GROUP BY ALL
)
SELECT cost_center_id, annual_budget, cloud_spent_ytd, estimated_end_of_year_cost,
       coalesce(commitments.n, 0) AS commitment_count, coalesce(unmet, 0) AS unmet_commitment,
       coalesce(untagged.n, 0) AS untagged_count, coalesce(spend, 0) AS untagged_spend
FROM cost_centers
LEFT JOIN ${cloud_burn_forecast} USING (cost_center_id)
LEFT JOIN commitments USING (cost_center_id)
LEFT JOIN untagged USING (cost_center_id)
