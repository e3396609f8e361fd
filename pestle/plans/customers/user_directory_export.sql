-- Every user with every phone number, in DuckDB SQL.
SELECT u.id AS user_id, u.name AS modified_by, u.created_at AS registered_date, u.registration_source AS reg_source,
    p.number
FROM app_users u
LEFT JOIN (SELECT id, phone.number FROM app_users, unnest(phones) AS t(phone)) p ON p.id = u.id
