WITH dates (table_name, row_id, column_name, given) AS (
    SELECT 'hardware_assets', asset_id, 'purchase_date', purchase_date FROM hardware_assets
    UNION ALL
    SELECT 'hardware_assets', asset_id, 'end_of_life_date', end_of_life_date FROM hardware_assets
    UNION ALL
    SELECT 'hardware_assets', asset_id, 'warranty_expiry', warranty_expiry FROM hardware_assets
    UNION ALL
    SELECT 'contracts', contract_id, 'start_date', start_date FROM contracts
    UNION ALL
    SELECT 'contracts', contract_id, 'end_date', end_date FROM contracts
    UNION ALL
    SELECT 'software_licenses', license_id, 'purchase_date', purchase_date FROM software_licenses
    UNION ALL
    SELECT 'software_licenses', license_id, 'renewal_date', renewal_date FROM software_licenses
    UNION ALL
    SELECT 'license_usage_log', log_id, 'snapshot_date', snapshot_date FROM license_usage_log
    UNION ALL
    SELECT 'invoices', invoice_id, 'invoice_date', invoice_date FROM invoices
    UNION ALL
    SELECT 'invoices', invoice_id, 'due_date', due_date FROM invoices
    UNION ALL
    SELECT 'invoices', invoice_id, 'paid_date', paid_date FROM invoices
)
SELECT table_name, row_id, column_name,
       if(year(given) <= 9994, (given + INTERVAL 5 YEAR)::DATE, NULL) AS shifted_date
FROM dates
