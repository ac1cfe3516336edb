WITH products AS (
    SELECT vendor_id, vendor_name, product_name,
           coalesce(sum(-balance) FILTER (balance < 0), 0)::BIGINT AS overused_seats,
           coalesce(sum(balance) FILTER (balance > 0), 0)::BIGINT AS spare_seats,
           max(unit_price_monthly) AS unit_price_monthly
    FROM (SELECT *, seats_purchased::BIGINT - seats_used AS balance FROM software_licenses)
    JOIN it_vendors USING (vendor_id)
    WHERE is_active = 1 AND lower(license_type) = 'per-seat' AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, greatest(overused_seats - spare_seats, 0) AS seats_to_buy,
       seats_to_buy * 12 * unit_price_monthly AS annual_true_up_cost
FROM products
WHERE overused_seats > 0
