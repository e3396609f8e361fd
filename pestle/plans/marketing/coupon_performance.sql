-- Orders, buyers, outcomes and cost per promotion, in DuckDB SQL.
WITH uses AS (
    SELECT
        promotion_id,
        order_id,
        max(coupon_code) AS code,
        max(promotion_total_paise) AS discount_paise,
        max(cash_back_total_paise) AS cashback_paise
    FROM order_promotions
    WHERE order_id IN (SELECT order_id FROM order_status_logs WHERE to_state = 3)
    GROUP BY promotion_id, order_id
)
SELECT
    u.promotion_id,
    max(u.code) AS coupon_code,
    count(*) AS order_count,
    count(DISTINCT o.user_id) AS buyers,
    count(*) FILTER (o.state = 6) AS delivered_count,
    count(*) FILTER (o.state = 7) AS cancelled_count,
    coalesce(sum(o.order_total_paise * 0.01), 0)::DECIMAL(18, 2) AS order_value,
    coalesce(sum(u.discount_paise * 0.01), 0)::DECIMAL(18, 2) AS discount,
    coalesce(sum(u.cashback_paise * 0.01), 0)::DECIMAL(18, 2) AS cashback
FROM uses u
JOIN pharmacy_orders o ON o.id = u.order_id
GROUP BY u.promotion_id
