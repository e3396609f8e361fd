-- Articles bounced in the last hours, in DuckDB SQL.
SELECT
    d.order_id,
    o.state,
    v.sku,
    v.name,
    d.deficit_quantity,
    w.store_name AS level_1_store,
    d.pincode,
    l.state_changed_on + INTERVAL 330 MINUTE AS confirmed_on,
    CASE l.channel WHEN 0 THEN 'call center' WHEN 1 THEN 'mobile' ELSE 'website' END AS channel
FROM order_deficit_logs d
JOIN pharmacy_orders o ON o.id = d.order_id AND o.state > 2
JOIN order_status_logs l ON l.order_id = d.order_id AND l.to_state = 3
LEFT JOIN warehouses w ON w.id = d.warehouse_id
LEFT JOIN product_variants v ON v.id = d.variant_id
WHERE confirmed_on > TIMESTAMP '2025-02-27 22:00:00'
