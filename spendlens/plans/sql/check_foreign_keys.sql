WITH orphans (table_name, column_name, key_value) AS (
    SELECT 'contracts', 'cost_center_id', cost_center_id
    FROM contracts ANTI JOIN cost_centers USING (cost_center_id)
    UNION ALL SELECT 'employees', 'cost_center_id', cost_center_id
    FROM employees ANTI JOIN cost_centers USING (cost_center_id)
    UNION ALL SELECT 'software_licenses', 'cost_center_id', cost_center_id
    FROM software_licenses ANTI JOIN cost_centers USING (cost_center_id)
    UNION ALL SELECT 'hardware_assets', 'cost_center_id', cost_center_id
    FROM hardware_assets ANTI JOIN cost_centers USING (cost_center_id)
    UNION ALL SELECT 'invoices', 'cost_center_id', cost_center_id
    FROM invoices ANTI JOIN cost_centers USING (cost_center_id)
    UNION ALL SELECT 'contracts', 'vendor_id', vendor_id
    FROM contracts ANTI JOIN it_vendors USING (vendor_id)
    UNION ALL SELECT 'software_licenses', 'vendor_id', vendor_id
    FROM software_licenses ANTI JOIN it_vendors USING (vendor_id)
    UNION ALL SELECT 'invoices', 'vendor_id', vendor_id
    FROM invoices ANTI JOIN it_vendors USING (vendor_id)
    UNION ALL SELECT 'software_licenses', 'contract_id', contract_id
    FROM software_licenses ANTI JOIN contracts USING (contract_id)
    UNION ALL SELECT 'invoices', 'contract_id', contract_id
    FROM invoices ANTI JOIN contracts USING (contract_id)
    UNION ALL SELECT 'hardware_assets', 'assigned_to_employee', assigned_to_employee
    FROM hardware_assets ANTI JOIN employees ON assigned_to_employee = employee_id
    UNION ALL SELECT 'license_usage_log', 'license_id', license_id
    FROM license_usage_log ANTI JOIN software_licenses USING (license_id)
)
SELECT *, count(*) AS occurrences
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
