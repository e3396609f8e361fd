-- What each warehouse's stock files must hold, in DuckDB SQL.
SELECT
    warehouse_id,
    count(*) AS row_count,
    coalesce(sum(available_quantity), 0)::BIGINT AS total_quantity,
    min(last_synced_at) AS oldest_sync,
    max(last_synced_at) AS newest_sync
FROM warehouse_variants
GROUP BY warehouse_id
