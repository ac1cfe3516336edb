WITH offers AS (
    SELECT l.*, vendor_name
    FROM software_licenses l JOIN it_vendors USING (vendor_id)
    WHERE is_active = 1
)
SELECT a.license_id AS license_id_a, b.license_id AS license_id_b, a.category AS license_category,
       a.product_name AS product_a, a.vendor_name AS vendor_a, a.annual_cost AS annual_cost_a,
       b.product_name AS product_b, b.vendor_name AS vendor_b, b.annual_cost AS annual_cost_b,
       annual_cost_a + annual_cost_b AS total_combined_category_spend
FROM offers a JOIN offers b ON lower(a.category) = lower(b.category)
WHERE a.license_id < b.license_id AND a.vendor_id <> b.vendor_id
ORDER BY total_combined_category_spend DESC NULLS LAST, 1, 2
