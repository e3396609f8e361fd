-- The stored timeline after three loads, computed in one go, in DuckDB SQL.
WITH changes AS (
    SELECT
        *,
        state_changed_on + INTERVAL 330 MINUTE AS at_local,
        CASE WHEN logged_at < DATE '2025-02-01' THEN 1 WHEN logged_at < DATE '2025-02-28' THEN 2 ELSE 3 END AS load_no
    FROM order_status_logs
)
SELECT
    order_id,
    max(at_local) FILTER (to_state = 3) AS confirmed_on,
    max(at_local) FILTER (to_state = 4) AS shipped,
    max(at_local) FILTER (to_state = 6) AS delivered_date,
    max(at_local) FILTER (to_state = 7) AS cancelled_date,
    first(to_state ORDER BY at_local DESC, to_state DESC) AS last_state,
    count(*) AS log_rows,
    min(load_no) AS first_load,
    max(load_no) AS last_load
FROM changes
GROUP BY order_id
