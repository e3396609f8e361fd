-- Stock sync requests for one store and one article, in DuckDB SQL.
SELECT id AS sync_id, status, created_at, parameters
FROM sync_services
WHERE contains(parameters, 'item_code: E0000001') AND contains(parameters, '077020')
