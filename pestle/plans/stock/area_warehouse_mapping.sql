-- The home city's service areas as a CSV file gives them back, in DuckDB SQL.
SELECT
    nullif(area.pincode, '') AS pincode,
    area.city_id,
    area.fulfillment_center_level AS level,
    nullif(area.name, '') AS area_name,
    w.id AS warehouse_id,
    nullif(w.store_name, '') AS store_name,
    nullif(w.erp_code, '') AS erp_code,
    area.delivery_tat
FROM warehouses w, unnest(w.service_areas) AS t(area)
WHERE area.city_id = 13
