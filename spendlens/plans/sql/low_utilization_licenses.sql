SELECT license_id, vendor_name, product_name, snapshot_date AS last_log_date, s.seats_purchased,
       seats_active, utilization_pct
FROM software_licenses
JOIN it_vendors USING (vendor_id)
JOIN ${latest_snapshot} s USING (license_id)
WHERE is_active = 1 AND utilization_pct < 50
ORDER BY utilization_pct, license_id
