SELECT *
FROM (
    SELECT asset_id, asset_tag, department_name, budget_owner, current_book_value,
           coalesce(warranty_expiry - DATE '2026-06-15' <= 90, false) AS warranty_due,
           asset_id IN (SELECT asset_id FROM ${zombie_assets}) AS zombie,
           EXISTS (FROM employees e WHERE employee_id = assigned_to_employee AND e.is_active = 0)
               AS offboarded
    FROM hardware_assets a LEFT JOIN cost_centers USING (cost_center_id)
    WHERE a.is_active = 1
)
WHERE warranty_due OR zombie OR offboarded
