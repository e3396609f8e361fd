-- Overdue refills of chronic medicines, in DuckDB SQL.
WITH purchases AS (
    SELECT o.id, o.user_id, (max(l.state_changed_on) + INTERVAL 330 MINUTE)::DATE AS day
    FROM pharmacy_orders o
    JOIN order_status_logs l ON l.order_id = o.id AND l.to_state = 3
    WHERE o.state = 6 AND o.user_id IS NOT NULL
    GROUP BY o.id, o.user_id
), chronic AS (
    SELECT id
    FROM product_variants, unnest(properties) AS t(entry)
    WHERE entry.property_id = 1352 AND entry.property_value = 'Chronic'
), habits AS (
    SELECT
        p.user_id,
        i.variant_id,
        count(DISTINCT p.day)::INT AS purchase_days,
        max(p.day) AS last_purchase,
        ((max(p.day) - min(p.day)) // nullif(count(DISTINCT p.day) - 1, 0))::INT AS usual_gap_days
    FROM purchases p
    JOIN line_items i ON i.order_id = p.id
    WHERE i.variant_id IN (FROM chronic)
    GROUP BY p.user_id, i.variant_id
)
SELECT *, last_purchase + usual_gap_days AS due_on
FROM habits
WHERE purchase_days >= 2 AND last_purchase + usual_gap_days < DATE '2025-02-28'
