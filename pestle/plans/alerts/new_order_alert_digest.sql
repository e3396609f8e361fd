-- One message per uncancelled order of the last quarter of an hour, in DuckDB SQL.
SELECT
    o.store_id,
    row_number() OVER (PARTITION BY o.store_id ORDER BY o.id)::INT AS message_no,
    'Recent new orders- ' || o.id || ' ' || coalesce(w.store_name, 'None') AS message,
    ['000000000001', '000000000002']
        || if(w.alert_number NOT IN ('000000000001', '000000000002'), [w.alert_number], []) AS recipients
FROM order_status_logs l
JOIN pharmacy_orders o ON o.id = l.order_id
LEFT JOIN warehouses w ON w.id = o.store_id
ANTI JOIN (FROM order_status_logs WHERE to_state = 7) cancellation ON cancellation.order_id = l.order_id
WHERE l.from_state = 2 AND l.to_state = 3 AND l.state_changed_on > TIMESTAMP '2025-02-28 09:45:00'
