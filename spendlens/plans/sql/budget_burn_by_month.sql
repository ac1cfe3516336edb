WITH charged AS (
    FROM invoices WHERE lower(status) IN ('paid', 'pending') AND year(invoice_date) = 2026
), months AS (
    SELECT cost_center_id, annual_budget, make_date(2026, n, 1) AS "month",
           coalesce(sum(amount_gross) FILTER (month(invoice_date) = n), 0) AS month_spend,
           coalesce(sum(amount_gross) FILTER (month(invoice_date) <= n), 0) AS ytd_spend
    FROM (SELECT *, unnest(range(1, 13)) AS n FROM cost_centers WHERE is_active = 1)
    LEFT JOIN charged USING (cost_center_id)
    GROUP BY cost_center_id, annual_budget, n
)
SELECT * EXCLUDE (annual_budget),
       round(((ytd_spend * 10000000)::HUGEINT
              // nullif((annual_budget * 100)::HUGEINT, 0))::DECIMAL(28, 0) * 0.001, 2)
           AS budget_utilization_pct,
       ytd_spend > annual_budget AS over_budget
FROM months
