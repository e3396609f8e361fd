-- Stock cover of the articles bounced in February 2025, in DuckDB SQL.
WITH demand AS (
    SELECT
        warehouse_id,
        variant_id,
        count(DISTINCT order_id) AS bounced_orders,
        coalesce(sum(deficit_quantity), 0)::BIGINT AS bounced_qty
    FROM order_deficit_logs
    WHERE warehouse_id IS NOT NULL AND variant_id IS NOT NULL AND order_id IN (
        SELECT order_id FROM order_status_logs WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-01-31 18:30:00'
    )
    GROUP BY warehouse_id, variant_id
), stock AS (
    SELECT s.warehouse_id, s.variant_id, w.code, max(s.available_quantity) AS quantity
    FROM warehouse_variants s
    LEFT JOIN warehouses w ON w.id = s.warehouse_id
    WHERE s.available_quantity > 0
    GROUP BY ALL
), supplied AS (
    SELECT
        d.*,
        sum(if(s.warehouse_id = d.warehouse_id, s.quantity, 0))::BIGINT AS store_stock,
        sum(if(s.warehouse_id <> d.warehouse_id AND s.code IN ('501', '502'), s.quantity, 0))::BIGINT AS depot_stock
    FROM demand d
    LEFT JOIN stock s ON s.variant_id = d.variant_id
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN store_stock >= bounced_qty THEN 'store' WHEN store_stock + depot_stock >= bounced_qty THEN 'depot'
        ELSE 'none' END AS cover
FROM supplied
