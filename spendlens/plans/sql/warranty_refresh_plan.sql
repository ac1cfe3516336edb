SELECT asset_id, asset_tag, category, make, model, warranty_expiry, end_of_life_date,
       department_name, budget_owner
FROM hardware_assets a JOIN cost_centers USING (cost_center_id)
WHERE a.is_active = 1 AND warranty_expiry - DATE '2026-06-15' <= 90
ORDER BY warranty_expiry, asset_id
