WITH offers AS (
    FROM software_licenses SEMI JOIN it_vendors USING (vendor_id) WHERE is_active = 1
)
SELECT license_id, l.renewal_date, l.seats_purchased::BIGINT - l.seats_used AS unused_seats,
       if(w.license_id IS NULL, 0, w.monthly_wasted_cost) AS monthly_wasted_cost,
       s.utilization_pct AS latest_utilization_pct,
       if(r.license_id IS NULL, 0, r.potential_annual_saving) AS potential_annual_saving,
       (SELECT count(*)
        FROM offers o
        WHERE lower(o.category) = lower(l.category) AND o.vendor_id <> l.vendor_id) AS overlap_count
FROM offers l
LEFT JOIN ${shelfware} w USING (license_id)
LEFT JOIN ${latest_snapshot} s USING (license_id)
LEFT JOIN ${renewal_radar} r USING (license_id)
