"""Registry of all jobs, keyed by function name."""

from __future__ import annotations

from tieout.plans import (
    audits,
    daily,
    history,
    intake,
    market_data,
    nav_checks,
    nav_comparison,
    nav_download,
    nested_reports,
    overnight,
    streams,
    summaries,
    triage,
    valuation,
)

_JOBS = (
    daily.consolidate_lots,
    daily.reconcile_positions,
    daily.position_breaks,
    daily.break_delta,
    daily.new_break_transactions,
    daily.new_break_positions,
    daily.break_history_matrix,
    daily.custodian_daily_totals,
    overnight.overnight_run,
    summaries.build_hierarchy,
    summaries.hierarchy_changes,
    summaries.summarize_breaks,
    summaries.break_rollups,
    summaries.summarize_what_if,
    summaries.summarize_external_recon,
    summaries.disputed_verdicts,
    triage.break_causes,
    triage.household_break_exposure,
    triage.top_breaks_per_custodian,
    triage.offsetting_breaks,
    triage.explain_unit_breaks,
    triage.suspected_splits,
    triage.misspelt_holdings,
    history.reconcile_backfill,
    history.break_episodes,
    history.break_aging,
    history.break_trend,
    history.systemic_security_breaks,
    history.tolerance_sweep,
    history.pivot_break_counts,
    history.approx_break_size_quantiles,
    history.approx_frequent_break_securities,
    history.predict_break_clearance,
    history.score_open_breaks,
    history.cluster_break_profiles,
    audits.audit_loaded_transactions,
    audits.match_orphan_transactions,
    audits.unloaded_custodian_transactions,
    audits.duplicate_loads,
    audits.position_roll_forward,
    intake.land_daily_drop,
    intake.load_database_table,
    intake.read_loader_delivery,
    intake.feed_quality_report,
    intake.approx_distinct_holdings,
    intake.validate_custodian_transactions,
    intake.upsert_custodian_transactions,
    intake.security_master_history,
    market_data.fill_fx_daily,
    market_data.fill_prices,
    market_data.asof_trade_prices,
    market_data.custodian_price_check,
    market_data.price_spikes,
    market_data.merge_price_quotes,
    valuation.value_transfers,
    valuation.value_transfers_cad_base,
    valuation.valuation_gaps,
    valuation.household_monthly_flows,
    valuation.transfers_vs_nav_deposits,
    valuation.internal_transfer_imbalances,
    valuation.linked_account_groups,
    nav_download.list_entities,
    nav_download.build_report_requests,
    nav_download.fetch_entity_reports,
    nav_download.ingest_nav_history,
    nav_download.download_and_compare_nav,
    nav_download.pending_entities,
    nav_comparison.skipped_nav_files,
    nav_comparison.compare_environments,
    nav_comparison.environment_breaks,
    nav_comparison.environment_break_counts,
    nav_comparison.compare_versions,
    nav_comparison.version_breaks,
    nav_comparison.nav_comparison_run,
    nav_comparison.version_drift_by_measure,
    nav_checks.combine_nav_files,
    nav_checks.clean_nav_history,
    nav_checks.unpivot_nav_measures,
    nav_checks.nav_roll_forward_check,
    nav_checks.nav_hierarchy_check,
    nav_checks.linked_return_gap,
    nav_checks.money_weighted_return,
    nav_checks.nav_return_outliers,
    nested_reports.report_columns,
    nested_reports.order_report_columns,
    nested_reports.flatten_report_items,
    nested_reports.report_cells,
    nested_reports.report_name_levels,
    nested_reports.hide_empty_items,
    nested_reports.holdings_report_table,
    nested_reports.report_subtotal_check,
    nested_reports.export_wide_reports,
    streams.stream_land_lots,
    streams.stream_break_register,
    streams.stream_dedupe_transactions,
    streams.stream_late_transactions,
    streams.stream_load_audit,
    streams.stream_latest_prices,
    streams.stream_value_transfers,
    streams.stream_nav_replies,
)

JOBS = {job.__name__: job for job in _JOBS}
