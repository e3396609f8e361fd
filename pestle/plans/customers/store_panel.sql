-- Store managers with their store's code, in DuckDB SQL.
SELECT u.id AS user_id, (SELECT code FROM warehouses WHERE id = u.managed_warehouse_id) AS code, u.name, u.email
FROM app_users u
WHERE u.managed_warehouse_id IS NOT NULL
