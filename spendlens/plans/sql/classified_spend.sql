WITH classes (label, tower, service, kind) AS (VALUES
    ('infrastructure', 'Infrastructure', 'Core Infra', 'Run'),
    ('saas', 'Applications', 'SaaS Apps', 'Run'),
    ('software', 'Applications', 'On-Premise Software', 'Run'),
    ('hardware', 'End User', 'Client Computing', 'Grow'),
    ('consulting', 'IT Management', 'Professional Services', 'Grow'),
    ('support', 'IT Management', 'Helpdesk/Support', 'Run'),
    ('telecom', 'Infrastructure', 'Network', 'Run'),
    ('security', 'Security', 'Security Ops', 'Run')
), booked AS (
    SELECT i.*, vendor_name, department_name,
           trim(CASE WHEN i.category <> '' THEN i.category
                     WHEN v.category <> '' THEN v.category END, ' ') AS raw_category
    FROM invoices i
    JOIN it_vendors v USING (vendor_id)
    JOIN cost_centers c USING (cost_center_id)
)
SELECT invoice_id, invoice_date, vendor_name, raw_category,
       coalesce(tower, 'Other/Unclassified') AS it_tower,
       coalesce(service, 'Other Services') AS it_service,
       coalesce(kind, 'Run') AS cost_type,
       if(is_capex = 1, 'CapEx', 'OpEx') AS financial_category,
       department_name, amount_gross
FROM booked LEFT JOIN classes ON label = lower(raw_category)
