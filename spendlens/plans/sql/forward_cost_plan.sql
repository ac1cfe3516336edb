WITH days AS (
    SELECT day::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM range(DATE '2026-07-01', DATE '2027-07-01', INTERVAL 1 DAY) calendar (day)
), contract_cents AS (
    SELECT cost_center_id, month,
           CASE WHEN day <= end_date THEN 'committed'
                WHEN end_date - notice_period_days < DATE '2026-06-15' THEN 'locked'
                ELSE 'avoidable' END AS kind,
           sum(annual_value * 100)::HUGEINT AS cents
    FROM contracts JOIN days ON day >= coalesce(start_date, day)
    WHERE lower(status) = 'active' AND end_date >= DATE '2026-06-15'
      AND (day <= end_date OR auto_renewal = 1)
    GROUP BY ALL
), costs AS (
    SELECT cost_center_id, month, kind,
           (sign(cents) * ((2 * abs(cents) + 365) // 730))::DECIMAL(24, 0) * 0.01 AS cost
    FROM contract_cents
    UNION ALL
    SELECT cost_center_id, date_trunc('month', renewal_date)::DATE, 'license', annual_cost
    FROM software_licenses WHERE is_active = 1
    UNION ALL
    SELECT cost_center_id, date_trunc('month', end_of_life_date)::DATE, 'refresh', purchase_price
    FROM hardware_assets WHERE is_active = 1
), wear AS (
    SELECT cost_center_id, month,
           fsum(current_book_value::DOUBLE / (end_of_life_date - DATE '2026-06-15')) AS depreciation
    FROM hardware_assets JOIN days ON day <= end_of_life_date
    WHERE is_active = 1
    GROUP BY ALL
)
SELECT cost_center_id, month,
       coalesce(sum(cost) FILTER (kind = 'committed'), 0) AS committed_cost,
       coalesce(sum(cost) FILTER (kind = 'locked'), 0) AS locked_renewal_cost,
       coalesce(sum(cost) FILTER (kind = 'avoidable'), 0) AS avoidable_renewal_cost,
       coalesce(sum(cost) FILTER (kind = 'license'), 0) AS license_renewal_cost,
       coalesce(sum(cost) FILTER (kind = 'refresh'), 0) AS refresh_cost,
       coalesce(any_value(depreciation), 0) AS depreciation
FROM (SELECT DISTINCT cost_center_id, month FROM cost_centers, days)
LEFT JOIN costs USING (cost_center_id, month)
LEFT JOIN wear USING (cost_center_id, month)
GROUP BY cost_center_id, month
