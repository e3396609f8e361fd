-- Invoice lines created since February 2024, in DuckDB SQL.
SELECT
    i.id AS invoice_id,
    i.order_id,
    i.order_id::VARCHAR || i.id::VARCHAR AS order_invoice_key,
    item.sku,
    item.quantity,
    item.shipped_qty,
    item.created_at
FROM invoices i, unnest(i.invoice_items) AS t(item)
WHERE item.created_at > TIMESTAMP '2024-01-31 18:30:00'
