SELECT *
FROM (VALUES
    ('cost_centers', (SELECT count(*) FROM cost_centers)),
    ('it_vendors', (SELECT count(*) FROM it_vendors)),
    ('contracts', (SELECT count(*) FROM contracts)),
    ('employees', (SELECT count(*) FROM employees)),
    ('software_licenses', (SELECT count(*) FROM software_licenses)),
    ('hardware_assets', (SELECT count(*) FROM hardware_assets)),
    ('invoices', (SELECT count(*) FROM invoices)),
    ('license_usage_log', (SELECT count(*) FROM license_usage_log))
) AS sizes (tabela, wiersze)
