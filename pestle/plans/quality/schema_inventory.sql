-- The columns of the twelve tables, in DuckDB SQL.
SELECT table_name, column_name, column_index::INT AS ordinal_position
FROM duckdb_columns()
WHERE table_name IN (
    'order_status_logs', 'pharmacy_orders', 'line_items', 'order_deficit_logs', 'order_promotions', 'invoices',
    'app_users', 'wallet_transactions', 'product_variants', 'warehouse_variants', 'warehouses', 'sync_services'
)
