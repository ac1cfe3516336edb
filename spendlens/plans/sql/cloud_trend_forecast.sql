WITH monthly AS (
    SELECT cost_center_id, date_diff('month', DATE '2024-06-01', invoice_date) AS x,
           sum(amount_gross) AS spend
    FROM invoices
    WHERE lower(category) = 'cloud services' AND x BETWEEN 0 AND 23
    GROUP BY ALL
), series AS (
    SELECT cost_center_id, annual_budget, x, coalesce(spend, 0) AS y
    FROM (SELECT *, unnest(range(24)) AS x
          FROM cost_centers SEMI JOIN monthly USING (cost_center_id)
          WHERE is_active = 1)
    LEFT JOIN monthly USING (cost_center_id, x)
), lines AS (
    SELECT cost_center_id, annual_budget, sum(y) FILTER (x >= 19) AS actual_to_may,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM series
    GROUP BY ALL
)
SELECT cost_center_id, annual_budget, actual_to_may,
       actual_to_may + sum(greatest(intercept + slope * x, 0)) AS forecast_year_total
FROM (SELECT *, unnest(range(24, 31)) AS x FROM lines)
GROUP BY cost_center_id, annual_budget, actual_to_may
