-- Invoiced and shipped quantities per order and sku since March 2024, in DuckDB SQL.
SELECT
    i.order_id,
    item.sku,
    i.order_id::VARCHAR || coalesce(item.sku, '') AS order_sku,
    sum(item.quantity)::BIGINT AS qty,
    sum(item.shipped_qty)::BIGINT AS shipped_qty
FROM invoices i, unnest(i.invoice_items) AS t(item)
WHERE i.created_at > TIMESTAMP '2024-02-29 18:30:00'
GROUP BY ALL
