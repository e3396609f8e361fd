"""Explicit schemas for the twelve tables in an extract. Timestamps are UTC and monetary amounts are in paise."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "order_status_logs": build_struct(
        order_id=BIGINT,
        from_state=INT,
        to_state=INT,
        state_changed_on=TIMESTAMP_NTZ,
        channel=INT,
        modified_by_id=BIGINT,
        reason=STRING,
        remarks=STRING,
        logged_at=TIMESTAMP_NTZ,
    ),
    "pharmacy_orders": build_struct(
        id=BIGINT,
        user_id=BIGINT,
        created_by_id=BIGINT,
        customer_id=BIGINT,
        state=INT,
        city_id=INT,
        store_id=BIGINT,
        fulfillment_center_id=BIGINT,
        slot_date=DATE,
        slot_description=STRING,
        pincode=STRING,
        delivery_remarks=STRING,
        payment_method=STRING,
        auto_completed=BOOLEAN,
        order_total_paise=BIGINT,
        shipping_total_paise=BIGINT,
        doctor_names=STRING,
        created_at=TIMESTAMP_NTZ,
        assignments=ArrayType(build_struct(action=STRING, created_at=TIMESTAMP_NTZ)),
    ),
    "line_items": build_struct(
        order_id=BIGINT,
        variant_id=BIGINT,
        quantity=INT,
        mrp_paise=BIGINT,
        sales_price_paise=BIGINT,
        total_paise=BIGINT,
        discount_amount_paise=BIGINT,
    ),
    "order_deficit_logs": build_struct(
        order_id=BIGINT,
        variant_id=BIGINT,
        deficit_quantity=INT,
        warehouse_id=BIGINT,
        pincode=STRING,
    ),
    "order_promotions": build_struct(
        order_id=BIGINT,
        promotion_id=BIGINT,
        promotion_total_paise=BIGINT,
        cash_back_total_paise=BIGINT,
        promo_name=STRING,
        coupon_code=STRING,
        campaign=STRING,
        starts_at=TIMESTAMP_NTZ,
        expires_at=TIMESTAMP_NTZ,
        promo_updated_at=TIMESTAMP_NTZ,
    ),
    "invoices": build_struct(
        id=BIGINT,
        order_id=BIGINT,
        number=STRING,
        amount_paise=BIGINT,
        wallet_amount=BIGINT,
        invoiced_at=TIMESTAMP_NTZ,
        created_at=TIMESTAMP_NTZ,
        invoice_items=ArrayType(
            build_struct(
                sku=STRING, quantity=INT, shipped_qty=INT, created_at=TIMESTAMP_NTZ
            )
        ),
    ),
    "app_users": build_struct(
        id=BIGINT,
        name=STRING,
        email=STRING,
        registration_source=INT,
        created_at=TIMESTAMP_NTZ,
        roles=STRING,
        is_agent=BOOLEAN,
        managed_warehouse_id=BIGINT,
        phones=ArrayType(
            build_struct(
                number=STRING,
                otp_requested_at=TIMESTAMP_NTZ,
                otp_verified_at=TIMESTAMP_NTZ,
                deleted_at=TIMESTAMP_NTZ,
            )
        ),
        wallet=build_struct(
            earned_points=BIGINT,
            spent_points=BIGINT,
            available_points=BIGINT,
            updated_at=TIMESTAMP_NTZ,
        ),
    ),
    "wallet_transactions": build_struct(
        id=BIGINT,
        user_id=BIGINT,
        transaction_type=STRING,
        points=BIGINT,
        summary=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "product_variants": build_struct(
        id=BIGINT,
        sku=STRING,
        name=STRING,
        product_name=STRING,
        category=STRING,
        properties=ArrayType(build_struct(property_id=INT, property_value=STRING)),
        brand_lists=ArrayType(STRING),
    ),
    "warehouse_variants": build_struct(
        warehouse_id=BIGINT,
        variant_id=BIGINT,
        available_quantity=INT,
        last_synced_at=TIMESTAMP_NTZ,
    ),
    "warehouses": build_struct(
        id=BIGINT,
        code=STRING,
        store_name=STRING,
        erp_code=STRING,
        dc_code=STRING,
        alert_number=STRING,
        must_sync=BOOLEAN,
        service_areas=ArrayType(
            build_struct(
                pincode=STRING,
                city_id=INT,
                name=STRING,
                fulfillment_center_level=INT,
                delivery_tat=INT,
            )
        ),
    ),
    "sync_services": build_struct(
        id=BIGINT,
        type=STRING,
        type_order_id=STRING,
        status=INT,
        order_id=BIGINT,
        type_of_api=STRING,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        error_message=STRING,
        retry_counts=INT,
        parameters=STRING,
    ),
}
