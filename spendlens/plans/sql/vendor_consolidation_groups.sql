WITH RECURSIVE offers AS (
    SELECT vendor_id, lower(l.category) AS need, annual_cost
    FROM software_licenses l JOIN it_vendors USING (vendor_id)
    WHERE is_active = 1 AND l.category IS NOT NULL
), links AS (
    SELECT DISTINCT a.vendor_id AS near, b.vendor_id AS far FROM offers a JOIN offers b USING (need)
), reached (origin, vendor_id) AS (
    SELECT vendor_id, vendor_id FROM offers
    UNION
    SELECT origin, far FROM reached JOIN links ON near = vendor_id WHERE origin < far
), members AS (
    SELECT vendor_id, min(origin) AS group_id FROM reached GROUP BY ALL
), totals AS (
    SELECT group_id, count(DISTINCT vendor_id) AS group_vendor_count,
           coalesce(sum(annual_cost), 0) AS group_annual_cost
    FROM members JOIN offers USING (vendor_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_id)
