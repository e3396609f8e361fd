-- Pending and failed calls of 27 February 2025, in DuckDB SQL.
SELECT id AS sync_id, type, type_order_id, if(status = 0, 'pending', 'failure') AS sync_status, order_id, type_of_api,
    created_at, updated_at, error_message, retry_counts
FROM sync_services
WHERE updated_at::DATE = DATE '2025-02-27' AND status IN (0, 2) AND type IN ('Erp', 'Wms', 'Courier')
