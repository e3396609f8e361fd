-- The stored cart list at the end of February 2025, in DuckDB SQL. The run on day 1 erases January's.
WITH runs AS (
    SELECT make_timestamp(2025, 2, day, 4, 0, 0) AS run_at FROM unnest([1, 7, 14, 21, 28]) AS t(day)
), listings AS (
    SELECT cart.id, cart.created_at, cart.order_total_paise, r.run_at
    FROM runs r
    JOIN pharmacy_orders cart ON date_trunc('month', cart.created_at) = date_trunc('month', r.run_at)
    JOIN order_status_logs l ON l.order_id = cart.id
    WHERE cart.city_id = 13 AND cart.created_at <= r.run_at AND l.logged_at <= r.run_at
    GROUP BY ALL
    HAVING count(*) FILTER (l.to_state = 0 AND l.channel IN (1, 4)) > 0 AND count(*) FILTER (l.to_state <> 0) = 0
)
SELECT
    id AS order_id,
    created_at + INTERVAL 330 MINUTE AS cart_created_at,
    (order_total_paise // 100)::DECIMAL(18, 2) AS cart_value,
    max(run_at) AS listed_at
FROM listings
GROUP BY ALL
