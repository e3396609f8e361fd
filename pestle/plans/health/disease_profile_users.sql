-- Contacts of users with articles for three conditions, in DuckDB SQL.
SELECT DISTINCT u.id AS user_id, entry.property_value AS disease_profile, u.name, u.email, phone.number
FROM app_users u
JOIN pharmacy_orders o ON o.user_id = u.id
JOIN line_items i ON i.order_id = o.id
JOIN product_variants v ON v.id = i.variant_id, unnest(v.properties) AS e(entry), unnest(u.phones) AS p(phone)
WHERE entry.property_id = 1351
    AND entry.property_value IN ('Cardiovascular disease', 'Diabetic', 'Gastro Intestinal Disorder')
