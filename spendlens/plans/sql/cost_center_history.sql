WITH effective AS (
    SELECT *, struct_pack(department_name, annual_budget, budget_owner, cost_center_code, is_active)
                  AS details
    FROM cost_center_changes
    QUALIFY 1 = row_number() OVER (PARTITION BY cost_center_id, changed_at ORDER BY change_id DESC)
), starts AS (
    FROM effective
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY cost_center_id ORDER BY changed_at)
)
SELECT cost_center_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY cost_center_id ORDER BY changed_at) AS valid_to,
       department_name, annual_budget, budget_owner, cost_center_code, is_active
FROM starts
