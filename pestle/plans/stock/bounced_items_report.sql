-- Articles bounced since December 2024 with the quantity ordered, in DuckDB SQL.
SELECT
    d.order_id,
    CASE o.state WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed'
        ELSE 'In-Progress' END AS status,
    v.sku,
    v.name,
    i.quantity AS order_qty,
    d.deficit_quantity,
    w.store_name AS level_1_store,
    d.pincode,
    l.state_changed_on + INTERVAL 330 MINUTE AS confirmed_on
FROM order_deficit_logs d
JOIN pharmacy_orders o ON o.id = d.order_id AND o.state > 2
JOIN order_status_logs l ON l.order_id = d.order_id AND l.to_state = 3
LEFT JOIN warehouses w ON w.id = d.warehouse_id
LEFT JOIN product_variants v ON v.id = d.variant_id
LEFT JOIN line_items i ON i.order_id = d.order_id AND 'SK-' || i.variant_id = v.sku
WHERE l.state_changed_on > TIMESTAMP '2024-11-30 18:30:00'
