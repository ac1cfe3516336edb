WITH terms AS (
    SELECT contract_id, vendor_id, cost_center_id, lower(contract_type) AS kind, start_date,
           coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM contracts
    WHERE start_date <= last_day
), renewals AS (
    SELECT b.vendor_id, b.cost_center_id, b.kind AS contract_type, max(a.last_day) + 1 AS gap_from,
           b.start_date - 1 AS gap_to, min(b.contract_id) AS next_contract_id
    FROM terms a JOIN terms b USING (vendor_id, cost_center_id)
    WHERE a.kind IS NOT DISTINCT FROM b.kind AND a.start_date < b.start_date
    GROUP BY ALL
)
SELECT * EXCLUDE (next_contract_id), (gap_to - gap_from + 1)::INTEGER AS gap_days, next_contract_id
FROM renewals
WHERE gap_from <= gap_to
