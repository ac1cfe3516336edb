SELECT invoice_id, i.vendor_id, i.contract_id, amount_gross,
       CASE WHEN i.contract_id IS NULL THEN 'no_contract'
            WHEN k.contract_id IS NULL THEN 'unknown_contract'
            WHEN k.vendor_id <> i.vendor_id THEN 'other_vendor'
            WHEN invoice_date < k.start_date OR invoice_date > k.end_date THEN 'outside_term'
       END AS problem,
       (SELECT s.contract_id
        FROM contracts s
        WHERE s.vendor_id = i.vendor_id AND s.cost_center_id = i.cost_center_id
          AND i.invoice_date BETWEEN s.start_date AND s.end_date
        ORDER BY s.start_date DESC, s.contract_id DESC
        LIMIT 1) AS suggested_contract_id
FROM invoices i LEFT JOIN contracts k ON k.contract_id = i.contract_id
WHERE problem IS NOT NULL
