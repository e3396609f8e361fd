-- The orders as a CSV file gives them back, in DuckDB SQL.
SELECT
    id,
    user_id,
    state,
    city_id,
    slot_date,
    nullif(slot_description, '') AS slot_description,
    nullif(pincode, '') AS pincode,
    nullif(delivery_remarks, '') AS delivery_remarks,
    nullif(payment_method, '') AS payment_method,
    auto_completed,
    order_total_paise,
    nullif(doctor_names, '') AS doctor_names,
    created_at
FROM pharmacy_orders
