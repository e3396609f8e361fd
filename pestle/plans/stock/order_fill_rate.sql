-- Ordered, shipped and bounced quantities per store and month, in DuckDB SQL.
WITH ordered AS (
    SELECT order_id, variant_id, coalesce(sum(quantity), 0) AS quantity
    FROM line_items
    WHERE variant_id IS NOT NULL
    GROUP BY ALL
), shipped AS (
    SELECT order_id, item.sku, sum(item.shipped_qty) AS quantity
    FROM invoices, unnest(invoice_items) AS t(item)
    GROUP BY ALL
), bounced AS (
    SELECT order_id, variant_id, sum(deficit_quantity) AS quantity FROM order_deficit_logs GROUP BY ALL
)
SELECT
    o.store_id,
    date_trunc('month', o.created_at + INTERVAL 330 MINUTE)::DATE AS month,
    count(*) AS articles,
    count(*) FILTER (coalesce(s.quantity, 0) < a.quantity) AS short_articles,
    sum(a.quantity)::BIGINT AS ordered_qty,
    coalesce(sum(s.quantity), 0)::BIGINT AS shipped_qty,
    coalesce(sum(b.quantity), 0)::BIGINT AS bounced_qty,
    shipped_qty / nullif(ordered_qty, 0) AS fill_rate
FROM pharmacy_orders o
JOIN ordered a ON a.order_id = o.id
LEFT JOIN shipped s ON s.order_id = o.id AND s.sku = 'SK-' || a.variant_id
LEFT JOIN bounced b ON b.order_id = o.id AND b.variant_id = a.variant_id
WHERE o.id IN (SELECT order_id FROM invoices)
GROUP BY 1, 2
