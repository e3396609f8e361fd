-- Promotions ranked by their last update, in DuckDB SQL.
SELECT *, rank() OVER (ORDER BY promo_updated_at DESC NULLS FIRST)::INT AS recency_rank
FROM (
    SELECT DISTINCT promotion_id, promo_name, coupon_code, campaign, starts_at, expires_at, promo_updated_at
    FROM order_promotions
)
