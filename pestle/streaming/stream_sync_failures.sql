-- Daily call counts once all calls have arrived, in DuckDB SQL.
SELECT
    updated_at::DATE AS day,
    type,
    count(*) AS calls,
    count(*) FILTER (status = 0) AS pending,
    count(*) FILTER (status = 1) AS success,
    count(*) FILTER (status = 2) AS failure,
    coalesce(sum(retry_counts) FILTER (status = 2), 0)::BIGINT AS failed_retries,
    max(updated_at) FILTER (status = 2) AS last_failure_at
FROM sync_services
WHERE type IN ('Erp', 'Wms', 'Courier')
GROUP BY ALL
