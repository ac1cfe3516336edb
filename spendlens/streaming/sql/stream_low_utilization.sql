SELECT license_id, snapshot_count, snapshot_date AS last_log_date, utilization_pct,
       coalesce(utilization_pct < 50, false) AS is_low,
       if(is_low, round(annual_cost::DECIMAL(22, 2) * (100 - utilization_pct) * 0.01, 2), 0)
           AS potential_annual_saving
FROM software_licenses
JOIN ${latest_snapshot} USING (license_id)
JOIN (SELECT license_id, count(*) AS snapshot_count FROM license_usage_log GROUP BY ALL)
     USING (license_id)
WHERE is_active = 1
