"""Registry of the jobs available from the command line."""

from pricecrate.analytics.audits import (
    discount_audit,
    off_topic_results,
    price_outliers,
)
from pricecrate.analytics.catalogue import (
    approx_similar_titles,
    cross_site_matches,
    product_groups,
    term_groups,
)
from pricecrate.analytics.comparison import (
    basket_cost_by_site,
    cheapest_site_per_term,
    monthly_price_rollup,
    relevant_cheapest_site_per_term,
    site_price_levels,
)
from pricecrate.analytics.history import (
    price_changes,
    price_periods,
    upsert_current_prices,
)
from pricecrate.analytics.listings import (
    bulk_offer_tiers,
    pack_option_prices,
    price_listings,
    unit_prices,
)
from pricecrate.analytics.monthly import assortment_changes, monthly_price_index
from pricecrate.analytics.sketches import (
    approx_distinct_products,
    approx_frequent_products,
    approx_price_quantiles,
)
from pricecrate.analytics.wholesale import (
    market_daily_trend,
    market_quotes,
    retail_markup_over_market,
)
from pricecrate.jobs.account import master_job_account
from pricecrate.jobs.archive import (
    append_master_rows,
    merge_late_captures,
    merge_runs_into_archive,
)
from pricecrate.jobs.backfill import backfill_master, restartable_master_backfill
from pricecrate.jobs.downloads import deliver_run_workbooks
from pricecrate.jobs.exports import (
    export_workbooks,
    import_saved_workbooks,
    write_site_tables,
)
from pricecrate.jobs.inbox import sweep_workbook_inbox
from pricecrate.jobs.ingest import ingest_captures
from pricecrate.jobs.maintenance import compact_table
from pricecrate.jobs.master import (
    master_across_redesigns,
    master_prices,
    master_source_order,
    output_manifest,
    stopped_run_outputs,
)
from pricecrate.jobs.monitoring import (
    card_counts,
    field_fill_rates,
    markup_class_drift,
    stale_result_pages,
)
from pricecrate.jobs.onboarding import add_site_to_archive
from pricecrate.jobs.publishing import publish_checked_runs
from pricecrate.jobs.quarantine import (
    dropped_cards,
    quarantine_failed_pages,
    reload_saved_error_pages,
    reprocess_renamed_markup,
)
from pricecrate.jobs.quotes import quote_uploads_from_archive
from pricecrate.jobs.records import (
    market_detail_tables,
    menu_items,
    page_link_records,
    product_cards,
)
from pricecrate.jobs.retention import expire_captures
from pricecrate.jobs.run_checks import (
    jiomart_location_check,
    missing_requests,
    request_plan,
    resume_stopped_runs,
    retry_outcomes,
    run_durations,
    run_report,
    term_coverage,
    unrequested_captures,
)
from pricecrate.jobs.site_prices import (
    agmarknet_prices,
    bigbasket_prices,
    bigbasket_prices_with_undiscounted,
    dmart_prices,
    hyperpure_prices,
    jiomart_prices,
)
from pricecrate.jobs.uploads import (
    price_workbook_files,
    read_term_workbooks,
    upload_to_master_workbook,
    validate_term_workbooks,
)
from pricecrate.learning.forecast import forecast_market_prices
from pricecrate.learning.imputation import estimate_missing_prices
from pricecrate.learning.seasons import cluster_price_seasons
from pricecrate.learning.selectors import (
    suggest_selector_repairs,
    trial_selector_repairs,
)
from pricecrate.learning.titles import (
    classify_listings,
    learn_title_commodity,
    learn_title_relevance,
)
from pricecrate.streaming.collectors import stream_menu_pairing, stream_site_failures
from pricecrate.streaming.downloads import stream_run_workbooks
from pricecrate.streaming.master import (
    stream_master,
    stream_master_across_redesigns,
    stream_upload_requests,
)
from pricecrate.streaming.price_alerts import stream_price_drop_alerts
from pricecrate.streaming.sessions import stream_collector_sessions

JOBS = (
    agmarknet_prices,
    bigbasket_prices,
    dmart_prices,
    hyperpure_prices,
    jiomart_prices,
    bigbasket_prices_with_undiscounted,
    master_prices,
    master_across_redesigns,
    master_job_account,
    publish_checked_runs,
    stopped_run_outputs,
    output_manifest,
    deliver_run_workbooks,
    master_source_order,
    upload_to_master_workbook,
    read_term_workbooks,
    validate_term_workbooks,
    price_workbook_files,
    sweep_workbook_inbox,
    quote_uploads_from_archive,
    backfill_master,
    restartable_master_backfill,
    ingest_captures,
    expire_captures,
    import_saved_workbooks,
    write_site_tables,
    export_workbooks,
    append_master_rows,
    merge_runs_into_archive,
    add_site_to_archive,
    merge_late_captures,
    request_plan,
    resume_stopped_runs,
    missing_requests,
    jiomart_location_check,
    run_durations,
    run_report,
    retry_outcomes,
    unrequested_captures,
    term_coverage,
    quarantine_failed_pages,
    reload_saved_error_pages,
    dropped_cards,
    reprocess_renamed_markup,
    card_counts,
    markup_class_drift,
    field_fill_rates,
    stale_result_pages,
    product_cards,
    page_link_records,
    market_detail_tables,
    menu_items,
    price_listings,
    unit_prices,
    pack_option_prices,
    bulk_offer_tiers,
    market_quotes,
    market_daily_trend,
    retail_markup_over_market,
    cheapest_site_per_term,
    relevant_cheapest_site_per_term,
    basket_cost_by_site,
    monthly_price_rollup,
    site_price_levels,
    discount_audit,
    off_topic_results,
    price_outliers,
    cross_site_matches,
    product_groups,
    term_groups,
    approx_similar_titles,
    upsert_current_prices,
    price_changes,
    price_periods,
    monthly_price_index,
    assortment_changes,
    approx_distinct_products,
    approx_price_quantiles,
    approx_frequent_products,
    stream_master,
    stream_master_across_redesigns,
    stream_run_workbooks,
    stream_upload_requests,
    stream_site_failures,
    stream_collector_sessions,
    stream_menu_pairing,
    stream_price_drop_alerts,
    learn_title_relevance,
    learn_title_commodity,
    forecast_market_prices,
    estimate_missing_prices,
    cluster_price_seasons,
    suggest_selector_repairs,
    trial_selector_repairs,
    classify_listings,
    compact_table,
)
