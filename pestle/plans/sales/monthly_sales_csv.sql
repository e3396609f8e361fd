-- The financial year's item sales as a CSV file gives them back, in DuckDB SQL.
WITH entries AS (
    SELECT id, entry.property_id, entry.property_value FROM product_variants, unnest(properties) AS t(entry)
), confirmations AS (
    FROM order_status_logs WHERE to_state = 3
)
SELECT
    o.id AS ord_id,
    i.variant_id,
    nullif(v.product_name, '') AS product_name,
    nullif(v.category, '') AS category,
    i.quantity,
    (i.mrp_paise * 0.01)::DECIMAL(18, 2) AS mrp,
    (i.sales_price_paise * 0.01)::DECIMAL(18, 2) AS sales_price,
    (i.total_paise * 0.01)::DECIMAL(18, 2) AS total_price,
    (i.discount_amount_paise * 0.01)::DECIMAL(18, 2) AS discount,
    CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_1,
    CASE c.channel
        WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
        WHEN 0 THEN if(contains(o.delivery_remarks, 'AGENTDESK'), 'Assisted', 'Call Center')
        ELSE 'Website' END AS channel,
    c.state_changed_on + INTERVAL 330 MINUTE AS confirmed_on,
    CASE o.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
        WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
    nullif(w.dc_code, '') AS dc_code,
    nullif(profile.property_value, '') AS d_profile,
    nullif(course.property_value, '') AS acute_chronic
FROM pharmacy_orders o
JOIN confirmations c ON c.order_id = o.id
JOIN line_items i ON i.order_id = o.id
LEFT JOIN warehouses w ON w.id = o.store_id
LEFT JOIN product_variants v ON v.id = i.variant_id
LEFT JOIN (FROM entries WHERE property_id = 1351) profile ON profile.id = v.id
LEFT JOIN (FROM entries WHERE property_id = 1352) course ON course.id = v.id
WHERE o.city_id = 13
    AND o.id IN (SELECT order_id FROM confirmations WHERE state_changed_on >= TIMESTAMP '2024-03-31 18:30:00')
