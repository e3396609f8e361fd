-- Sales of four disease profiles since 2024 with the buyer's contact, in DuckDB SQL.
WITH entries AS (
    SELECT id, entry.property_id, entry.property_value FROM product_variants, unnest(properties) AS t(entry)
), live_phones AS (
    SELECT id AS user_id, phone.number FROM app_users, unnest(phones) AS t(phone) WHERE phone.deleted_at IS NULL
), confirmations AS (
    FROM order_status_logs WHERE to_state = 3
)
SELECT
    o.id AS ord_id,
    o.user_id,
    p.number,
    buyer.name,
    v.product_name,
    CASE c.channel
        WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
        WHEN 0 THEN if(contains(o.delivery_remarks, 'AGENTDESK'), 'Assisted',
            if(contains(confirmer.roles, 'ecom_desk'), 'Ecom_CC', 'Call Center'))
        ELSE 'Website' END AS channel,
    c.state_changed_on + INTERVAL 330 MINUTE AS confirmed_on,
    profile.property_value AS d_profile,
    course.property_value AS acute_chronic
FROM pharmacy_orders o
JOIN confirmations c ON c.order_id = o.id
JOIN line_items i ON i.order_id = o.id
JOIN product_variants v ON v.id = i.variant_id
JOIN (FROM entries WHERE property_id = 1351) profile ON profile.id = v.id
LEFT JOIN (FROM entries WHERE property_id = 1352) course ON course.id = v.id
LEFT JOIN app_users confirmer ON confirmer.id = c.modified_by_id
LEFT JOIN app_users buyer ON buyer.id = o.user_id
LEFT JOIN live_phones p ON p.user_id = o.user_id
WHERE o.city_id = 13
    AND profile.property_value IN ('CNS disorder', 'Cardiovascular disease', 'Diabetic', 'Hypertension')
    AND o.id IN (SELECT order_id FROM confirmations WHERE state_changed_on >= TIMESTAMP '2023-12-31 18:30:00')
