-- Everyone who ordered since 2024, in DuckDB SQL.
SELECT DISTINCT
    o.user_id,
    buyer.name AS cust_name,
    list_max([phone.number FOR phone IN buyer.phones IF phone.deleted_at IS NULL]) AS cust_number
FROM (FROM order_status_logs WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2023-12-31 18:30:00') l
LEFT JOIN pharmacy_orders o ON o.id = l.order_id
LEFT JOIN app_users buyer ON buyer.id = o.user_id
