"""Registry of the jobs and reports exposed as CLI commands, each named after its function."""

from tradehall.accounts import (
    authorization,
    integrity,
    migration,
    registration,
    retention,
    sessions,
)
from tradehall.analytics import activity, affinity, sales, security, sketches
from tradehall.catalog import (
    documents,
    export,
    listings,
    loading,
    maintenance,
    reports,
    search,
    submissions,
)
from tradehall.models import categories, jobs, prices, segments
from tradehall.plans import boot, housekeeping, importing
from tradehall.purchases import (
    archive,
    audit,
    checkout,
    messages,
    reconciliation,
    requests,
)
from tradehall.streaming import aggregates, alerts, services, spells

_FUNCTIONS = (
    # Installation
    boot.boot,
    importing.import_tables,
    housekeeping.compact_tables,
    # Catalog
    loading.init_products,
    loading.append_products,
    loading.add_product,
    loading.add_product_files,
    loading.ingest_products,
    loading.upsert_products,
    submissions.submit_products,
    submissions.submission_outcomes,
    documents.decode_documents,
    documents.check_documents,
    documents.document_outcomes,
    listings.scan_products,
    listings.lookup_products,
    search.update_search_index,
    search.search_index,
    search.search_products,
    export.export_products,
    export.export_pages,
    maintenance.deduplicate_catalog,
    maintenance.compact_products,
    maintenance.repair_prices,
    maintenance.merge_category_spellings,
    reports.price_history,
    reports.repeated_listings,
    reports.price_outliers,
    # Accounts
    migration.upgrade,
    migration.downgrade,
    migration.load_accounts,
    registration.seed_users,
    registration.register_users,
    registration.registration_outcomes,
    registration.contested_logins,
    sessions.open_sessions,
    sessions.close_sessions,
    sessions.expire_sessions,
    sessions.logged_out_sessions,
    sessions.replay_registrations_and_logins,
    retention.archive_old_activity,
    authorization.check_sessions,
    authorization.resolve_roles,
    authorization.gate_by_role,
    integrity.check_unique_keys,
    integrity.check_foreign_keys,
    integrity.check_required_fields,
    # Purchases
    checkout.resolve_purchases,
    checkout.publish_purchases,
    checkout.purchase_outcomes,
    requests.unmatched_requests,
    requests.stale_session_requests,
    requests.purchase_outcomes_hourly,
    requests.replay_catalog_and_purchases,
    messages.sort_out_messages,
    messages.topic_delivery_health,
    reconciliation.resend_unpublished_purchases,
    archive.merge_purchase_messages,
    archive.build_purchase_facts,
    audit.audit_purchases,
    audit.double_purchases,
    # Streams
    services.stream_purchases,
    services.stream_products,
    services.stream_product_documents,
    services.stream_registrations,
    services.stream_logins,
    services.stream_logouts,
    services.stream_sessions,
    services.stream_purchase_archive,
    aggregates.stream_seller_revenue,
    aggregates.stream_trending_products,
    spells.stream_visit_spells,
    alerts.stream_requests_after_logout,
    # Reports
    sales.seller_monthly_statements,
    sales.category_revenue_rollup,
    sales.top_products_per_category,
    sales.category_sell_through,
    sales.customer_profiles,
    sales.buyer_cohort_retention,
    activity.user_sessions,
    activity.peak_open_sessions,
    activity.purchase_session_attribution,
    activity.daily_active_users,
    activity.visit_login_purchase_funnel,
    security.lookalike_logins,
    security.failed_login_bursts,
    security.score_suspicious_accounts,
    affinity.products_bought_together,
    affinity.frequent_product_sets,
    affinity.copurchase_groups,
    affinity.similar_products,
    affinity.product_pagerank,
    sketches.sketch_seller_buyers,
    sketches.seller_buyers_by_month,
    sketches.seller_buyers_between,
    sketches.price_quantiles,
    sketches.hot_products,
    # Models
    jobs.learn_categories,
    jobs.learn_prices,
    jobs.learn_recommendations,
    jobs.learn_repeat_purchases,
    jobs.learn_demand,
    jobs.model_quality,
    categories.predict_category,
    prices.suggest_price,
    segments.segment_customers,
)

COMMANDS = {function.__name__.replace("_", "-"): function for function in _FUNCTIONS}
