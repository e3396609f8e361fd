"""Registry of all jobs, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from pestle.models.cancellation import cancellation_risk_model
from pestle.models.churn import churn_risk_model
from pestle.models.clusters import customer_clusters
from pestle.plans.alerts.new_orders import new_order_alert_digest, new_order_alerts
from pestle.plans.carts.abandoned import (
    cart_abandoned_monthly_upsert,
    cart_abandoned_report,
)
from pestle.plans.customers.contacts import (
    churned_customers,
    purchaser_list,
    registered_not_ordered,
    store_panel,
    user_directory_export,
)
from pestle.plans.customers.linked import linked_accounts
from pestle.plans.customers.new_buyers import (
    first_orders,
    new_user_first_order_lines,
    new_user_order_counts,
)
from pestle.plans.customers.segments import (
    approx_active_buyers,
    reorder_cohorts,
    user_segments,
)
from pestle.plans.health.chronic import (
    acute_chronic_master,
    chronic_customers,
    chronic_refill_due,
)
from pestle.plans.health.profiles import disease_profile_counts, disease_profile_users
from pestle.plans.marketing.coupons import (
    campaign_orders,
    coupon_orders_by_date,
    coupon_performance,
    coupon_usage_detail,
    promotion_list_publish,
)
from pestle.plans.marketing.funnel import (
    funnel_from_orders,
    marketing_funnel,
    marketing_funnel_backfill,
)
from pestle.plans.orders.backlog import order_backlog_history
from pestle.plans.orders.delivery import (
    approx_delivery_percentiles,
    delivery_slot_adherence,
)
from pestle.plans.orders.export import orders_csv_round_trip
from pestle.plans.orders.outcomes import cancellation_reasons, store_response_rates
from pestle.plans.orders.report import (
    order_detail_report,
    order_report,
    order_report_coupons,
    order_report_deduplicated,
)
from pestle.plans.orders.sequence import order_sequence_report
from pestle.plans.orders.summaries import (
    daily_order_dashboard,
    order_summary_by_channel,
)
from pestle.plans.orders.timeline import order_timeline, order_timeline_merge
from pestle.plans.quality.duplicates import (
    order_duplicate_audit,
    wallet_double_count_audit,
    wallet_duplicate_postings,
)
from pestle.plans.quality.integrity import source_integrity_check
from pestle.plans.quality.schema import schema_inventory
from pestle.plans.sales.best_sellers import approx_best_sellers
from pestle.plans.sales.invoices import invoice_items_export, shipped_quantity
from pestle.plans.sales.items import (
    brand_list_sales,
    disease_profile_sales,
    item_sales_report,
    monthly_sales_csv,
)
from pestle.plans.sales.listed import listed_article_sales
from pestle.plans.scheduled import scheduled_reports_run
from pestle.plans.stock.inventory import (
    area_warehouse_mapping,
    inventory_dump,
    variant_property_entries,
    variant_property_table,
    warehouse_stock_export,
)
from pestle.plans.stock.shortages import (
    bounced_items_recent,
    bounced_items_report,
    bounced_stock_cover,
    order_fill_rate,
)
from pestle.plans.stock.sync import (
    stock_sync_status,
    stores_not_synced,
    stores_synced_today,
    sync_failures,
    sync_request_search,
)
from pestle.plans.upkeep.load_by_day import extract_load_by_day
from pestle.plans.upkeep.results import published_results_catalogue
from pestle.plans.wallets.balances import (
    agent_wallets,
    first_order_promotion_wallets,
    wallet_balance_export,
    wallet_credit_debit,
    wallet_reconciliation,
)
from pestle.plans.wallets.postings import (
    gift_wallet_debits,
    second_order_cashback,
    wallet_statements,
    welcome_credits,
)
from pestle.streaming.articles import stream_bounced_items, stream_item_sales
from pestle.streaming.months import stream_month_rollover
from pestle.streaming.orders import (
    stream_new_order_alerts,
    stream_open_carts,
    stream_order_report_refresh,
)
from pestle.streaming.totals import stream_sync_failures, stream_wallet_totals

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        order_report,
        order_report_coupons,
        order_report_deduplicated,
        order_detail_report,
        delivery_slot_adherence,
        approx_delivery_percentiles,
        orders_csv_round_trip,
        store_response_rates,
        cancellation_reasons,
        order_sequence_report,
        order_summary_by_channel,
        daily_order_dashboard,
        order_timeline,
        order_timeline_merge,
        order_backlog_history,
        item_sales_report,
        brand_list_sales,
        monthly_sales_csv,
        disease_profile_sales,
        approx_best_sellers,
        invoice_items_export,
        shipped_quantity,
        listed_article_sales,
        cart_abandoned_report,
        cart_abandoned_monthly_upsert,
        new_order_alerts,
        new_order_alert_digest,
        churned_customers,
        purchaser_list,
        registered_not_ordered,
        user_directory_export,
        store_panel,
        linked_accounts,
        first_orders,
        new_user_first_order_lines,
        new_user_order_counts,
        user_segments,
        reorder_cohorts,
        approx_active_buyers,
        acute_chronic_master,
        chronic_customers,
        chronic_refill_due,
        disease_profile_users,
        disease_profile_counts,
        promotion_list_publish,
        coupon_usage_detail,
        coupon_orders_by_date,
        campaign_orders,
        coupon_performance,
        marketing_funnel,
        marketing_funnel_backfill,
        funnel_from_orders,
        wallet_balance_export,
        agent_wallets,
        first_order_promotion_wallets,
        wallet_credit_debit,
        wallet_reconciliation,
        wallet_statements,
        gift_wallet_debits,
        welcome_credits,
        second_order_cashback,
        warehouse_stock_export,
        inventory_dump,
        variant_property_table,
        variant_property_entries,
        area_warehouse_mapping,
        bounced_items_report,
        bounced_items_recent,
        bounced_stock_cover,
        order_fill_rate,
        stock_sync_status,
        stores_synced_today,
        stores_not_synced,
        sync_failures,
        sync_request_search,
        order_duplicate_audit,
        wallet_double_count_audit,
        wallet_duplicate_postings,
        source_integrity_check,
        schema_inventory,
        scheduled_reports_run,
        extract_load_by_day,
        published_results_catalogue,
        stream_item_sales,
        stream_bounced_items,
        stream_new_order_alerts,
        stream_order_report_refresh,
        stream_month_rollover,
        stream_open_carts,
        stream_wallet_totals,
        stream_sync_failures,
        cancellation_risk_model,
        churn_risk_model,
        customer_clusters,
    )
}


def get_expected_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query for its default parameters, or None if it has no SQL equivalent."""
    return read_job_sql(job, job.__name__)


def read_job_sql(job: Job, name: str) -> str | None:
    """Read ``<name>.sql`` from the directory of the job's module, or return None if the file does not exist."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{name}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
