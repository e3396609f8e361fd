-- The lines of new users' first orders, in DuckDB SQL.
WITH confirmations AS (
    SELECT *, state_changed_on + INTERVAL 330 MINUTE AS at_local FROM order_status_logs WHERE to_state = 3
), firsts AS (
    SELECT o.*, c.at_local AS first_local
    FROM pharmacy_orders o
    JOIN app_users creator ON creator.id = o.created_by_id
    JOIN app_users buyer ON buyer.id = o.user_id
    JOIN confirmations c ON c.order_id = o.id
    WHERE o.created_at > TIMESTAMP '2023-03-31 18:30:00' AND o.state > 2 AND o.city_id = 13
        AND creator.created_at > TIMESTAMP '2023-03-31 18:30:00'
        AND buyer.created_at > DATE '2023-03-31' AND buyer.registration_source IN (0, 1, 4)
        AND c.state_changed_on >= TIMESTAMP '2023-03-31 18:30:00'
        AND c.state_changed_on < TIMESTAMP '2025-02-28 10:00:00'
    QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY c.state_changed_on, o.id) = 1
)
SELECT
    o.id AS ord_id,
    CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' WHEN 4 THEN 'Website' ELSE 'others' END AS channel,
    CASE o.state WHEN 3 THEN 'order_received' WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery'
        WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled'
        ELSE 'In-Progress' END AS detailed_status,
    i.variant_id,
    concat(o.id, i.variant_id) AS order_variant_id,
    c.at_local AS confirmed_on,
    w.dc_code,
    v.product_name,
    v.category,
    o.customer_id,
    c.modified_by_id,
    o.city_id,
    o.payment_method,
    o.auto_completed,
    (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
    (o.shipping_total_paise * 0.01)::DECIMAL(18, 2) AS shipping_charge,
    i.quantity,
    (i.mrp_paise * 0.01)::DECIMAL(18, 2) AS mrp,
    (i.sales_price_paise * 0.01)::DECIMAL(18, 2) AS sales_price,
    (i.total_paise * 0.01)::DECIMAL(18, 2) AS total_price,
    (i.discount_amount_paise * 0.01)::DECIMAL(18, 2) AS discount,
    CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
        WHEN 4 THEN 'Website' ELSE 'others' END AS channel2
FROM firsts o
JOIN confirmations c ON c.order_id = o.id
JOIN line_items i ON i.order_id = o.id
LEFT JOIN warehouses w ON w.id = o.store_id
LEFT JOIN product_variants v ON v.id = i.variant_id
WHERE o.first_local > TIMESTAMP '2023-12-31 18:30:00' AND c.state_changed_on >= TIMESTAMP '2023-12-31 18:30:00'
