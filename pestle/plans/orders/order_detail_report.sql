-- Every detail of the orders confirmed since December 2024, in DuckDB SQL.
WITH confirmed AS (
    SELECT order_id, max(state_changed_on) AS at_utc, max(channel) AS channel, max(modified_by_id) AS confirmer_id
    FROM order_status_logs
    WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2024-11-30 18:30:00'
    GROUP BY order_id
), changes AS (
    SELECT *, state_changed_on + INTERVAL 330 MINUTE AS at_local FROM order_status_logs
), live_phones AS (
    SELECT id AS user_id, phone.number FROM app_users, unnest(phones) AS t(phone) WHERE phone.deleted_at IS NULL
), slots AS (
    SELECT id AS order_id, [
        CASE WHEN regexp_full_match(piece, ' *([01]?[0-9]|2[0-3])(:[0-5][0-9])? *')
            THEN slot_date + try_strptime(trim(piece), ['%H:%M', '%H'])::TIME END
        FOR piece IN string_split(slot_description, '-')
    ] AS bounds
    FROM pharmacy_orders
), details AS (
    SELECT
        c.order_id,
        o.user_id AS created_by_id,
        CASE o.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
            WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
        o.city_id,
        o.delivery_remarks,
        o.payment_method,
        (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
        (o.shipping_total_paise * 0.01)::DECIMAL(18, 2) AS shipping_charge,
        CASE o.state WHEN 3 THEN 'order_received' WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery'
            WHEN 17 THEN 'rescheduled' ELSE status END AS detailed_status,
        dispatch.at_local AS out_for_delivery,
        c.at_utc + INTERVAL 330 MINUTE AS confirmed_on,
        CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_name,
        shipment.at_local AS shipped,
        packer.code AS fulfillment_center,
        o.slot_description,
        o.slot_date AS expected_delivery,
        confirmer.name AS modified_by,
        cancellation.reason,
        cancellation.remarks,
        cancellation.at_local AS cancelled_date,
        delivery.at_local AS delivered_date,
        CASE c.channel
            WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
            WHEN 0 THEN if(contains(o.delivery_remarks, 'AGENTDESK'), 'Assisted',
                if(contains(confirmer.roles, 'ecom_desk'), 'Ecom_CC', 'Call Center'))
            ELSE 'Website' END AS channel2,
        (i.amount_paise // 100)::DECIMAL(18, 2) AS invoiced_amt,
        if(contains(shipper.roles, 'dispatch'), shipper.name, 'Others') AS shipped_by,
        s.bounds[1] AS exp_delivery_start,
        s.bounds[2] AS exp_delivery_end,
        CASE WHEN delivery.at_local IS NULL THEN 'Undelivered' WHEN delivery.at_local < s.bounds[1] THEN 'Early'
            WHEN delivery.at_local > s.bounds[2] THEN 'Delay' ELSE 'Between Slot' END AS delivery_flag,
        p.number,
        buyer.name AS user_name,
        o.pincode,
        i.wallet_amount,
        store.code AS actual_mapped_dc,
        buyer.created_at AS registration_date,
        o.auto_completed,
        o.doctor_names,
        o.customer_id,
        i.invoiced_at,
        buyer.registration_source
    FROM confirmed c
    LEFT JOIN pharmacy_orders o ON o.id = c.order_id
    LEFT JOIN slots s ON s.order_id = c.order_id
    LEFT JOIN app_users buyer ON buyer.id = o.user_id
    LEFT JOIN live_phones p ON p.user_id = o.user_id
    LEFT JOIN app_users confirmer ON confirmer.id = c.confirmer_id
    LEFT JOIN warehouses packer ON packer.id = o.fulfillment_center_id
    LEFT JOIN warehouses store ON store.id = o.store_id
    LEFT JOIN (FROM changes WHERE to_state = 4) shipment ON shipment.order_id = c.order_id
    LEFT JOIN (FROM changes WHERE to_state = 5) dispatch ON dispatch.order_id = c.order_id
    LEFT JOIN (FROM changes WHERE to_state = 6) delivery ON delivery.order_id = c.order_id
    LEFT JOIN (FROM changes WHERE to_state = 7) cancellation ON cancellation.order_id = c.order_id
    LEFT JOIN app_users shipper ON shipper.id = shipment.modified_by_id
    LEFT JOIN invoices i ON i.order_id = c.order_id
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY created_by_id
        ORDER BY confirmed_on, order_id, shipped, shipped_by, out_for_delivery, delivered_date, cancelled_date, reason,
            remarks, invoiced_at, invoiced_amt, wallet_amount, number
    )::INT AS nth_order
    FROM details
)
SELECT *, if(nth_order = 1, '1st Order', 'Not First Order') AS new_flag FROM numbered
