-- Sales of the own-brand and generic lists since December 2024, in DuckDB SQL.
WITH entries AS (
    SELECT id, entry.property_id, entry.property_value FROM product_variants, unnest(properties) AS t(entry)
), memberships AS (
    SELECT DISTINCT id, brand_list
    FROM product_variants, unnest(brand_lists) AS t(brand_list)
    WHERE brand_list IN ('own_brand', 'generic')
), confirmations AS (
    FROM order_status_logs WHERE to_state = 3
)
SELECT
    m.brand_list,
    o.id AS ord_id,
    i.variant_id,
    v.product_name,
    v.category,
    i.quantity,
    (i.mrp_paise * 0.01)::DECIMAL(18, 2) AS mrp,
    (i.sales_price_paise * 0.01)::DECIMAL(18, 2) AS sales_price,
    (i.total_paise * 0.01)::DECIMAL(18, 2) AS total_price,
    (i.discount_amount_paise * 0.01)::DECIMAL(18, 2) AS discount,
    confirmer.name AS modified_by,
    CASE c.channel
        WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
        WHEN 0 THEN if(contains(o.delivery_remarks, 'AGENTDESK'), 'Assisted',
            if(contains(confirmer.roles, 'ecom_desk'), 'Ecom_CC', 'Call Center'))
        ELSE 'Website' END AS channel,
    c.state_changed_on + INTERVAL 330 MINUTE AS confirmed_on,
    CASE o.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
        WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
    w.dc_code,
    profile.property_value AS d_profile,
    course.property_value AS acute_chronic,
    day(confirmed_on)::INT AS day,
    strftime(confirmed_on, '%b') AS month_name
FROM pharmacy_orders o
JOIN confirmations c ON c.order_id = o.id
JOIN line_items i ON i.order_id = o.id
JOIN product_variants v ON v.id = i.variant_id
JOIN memberships m ON m.id = v.id
LEFT JOIN app_users confirmer ON confirmer.id = c.modified_by_id
LEFT JOIN warehouses w ON w.id = o.store_id
LEFT JOIN (FROM entries WHERE property_id = 1351) profile ON profile.id = v.id
LEFT JOIN (FROM entries WHERE property_id = 1352) course ON course.id = v.id
WHERE o.city_id = 13
    AND o.id IN (SELECT order_id FROM confirmations WHERE state_changed_on >= TIMESTAMP '2024-11-30 18:30:00')
