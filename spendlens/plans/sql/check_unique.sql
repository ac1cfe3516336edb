WITH submissions AS (
    SELECT DISTINCT * FROM invoice_inbox
), held (table_name, column_name, value) AS (
    SELECT 'cost_centers', 'cost_center_id', cost_center_id::TEXT FROM cost_centers
    UNION ALL SELECT 'it_vendors', 'vendor_id', vendor_id::TEXT FROM it_vendors
    UNION ALL SELECT 'contracts', 'contract_id', contract_id::TEXT FROM contracts
    UNION ALL SELECT 'employees', 'employee_id', employee_id::TEXT FROM employees
    UNION ALL SELECT 'software_licenses', 'license_id', license_id::TEXT FROM software_licenses
    UNION ALL SELECT 'hardware_assets', 'asset_id', asset_id::TEXT FROM hardware_assets
    UNION ALL SELECT 'invoices', 'invoice_id', invoice_id::TEXT FROM invoices
    UNION ALL SELECT 'license_usage_log', 'log_id', log_id::TEXT FROM license_usage_log
    UNION ALL SELECT 'cost_centers', 'cost_center_code', cost_center_code FROM cost_centers
    UNION ALL SELECT 'employees', 'email', email FROM employees
    UNION ALL SELECT 'hardware_assets', 'asset_tag', asset_tag FROM hardware_assets
    UNION ALL SELECT 'hardware_assets', 'serial_number', serial_number FROM hardware_assets
    UNION ALL SELECT 'invoices', 'invoice_number', invoice_number FROM invoices
    UNION ALL SELECT 'invoice_inbox', 'invoice_id', invoice_id::TEXT FROM submissions
    UNION ALL SELECT 'invoice_inbox', 'invoice_number', invoice_number FROM submissions
)
SELECT table_name, column_name, lower(value) AS key_value, count(*) AS occurrences
FROM held
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
