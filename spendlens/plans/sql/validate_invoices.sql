SELECT s.* EXCLUDE (batch_id, submitted_at), coalesce(c.is_active <> 0, false) AS accepted,
       CASE WHEN c.is_active IS NULL THEN 'ERROR GOVERNANCE: Cost Center does not exists!'
            WHEN c.is_active = 0 THEN 'ERROR GOVERNANCE: Dept ' || c.department_name
                                      || ' is inactive. Cannot assign the cost!'
       END AS error_message
FROM invoice_inbox s LEFT JOIN cost_centers c USING (cost_center_id)
