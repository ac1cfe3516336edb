SELECT * EXCLUDE (spent), spent AS actual_spent_so_far,
       committed_annual_amount - spent AS commitment_balance,
       if(spent >= committed_annual_amount,
          'Commitment fulfilled (Possible On-Demand)',
          'In Progress (Risk of underspending the budget)') AS commitment_status
FROM (
    SELECT contract_id, contract_name, vendor_name, department_name,
           annual_value AS committed_annual_amount,
           (SELECT coalesce(sum(amount_gross), 0)
            FROM invoices i
            WHERE i.contract_id = k.contract_id
              AND lower(i.category) = 'cloud services' AND lower(i.status) = 'paid') AS spent
    FROM contracts k
    JOIN it_vendors v USING (vendor_id)
    JOIN cost_centers c USING (cost_center_id)
    WHERE lower(contract_type) = 'cloud commitment' AND lower(k.status) = 'active'
)
