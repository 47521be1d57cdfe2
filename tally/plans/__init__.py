"""Jobs over the stored tables: functions of ``(spark, tables_dir)`` that
return DataFrames. :data:`JOBS` lists them by name."""

from __future__ import annotations

from tally.plans import estimates, ingest, lookup, series, snapshot, trends

JOBS = {
    # per-place series
    "build_daily": series.build_daily,
    "build_daily_single_precision": series.build_daily_single_precision,
    "daily_deltas": series.daily_deltas,
    "rolling_mean": series.rolling_mean,
    "detect_changes": series.detect_changes,
    "with_min_history": series.with_min_history,
    "series_peaks": series.series_peaks,
    "series_arrays": series.series_arrays,
    "normalize_series": series.normalize_series,
    "negative_corrections": series.negative_corrections,
    "world_daily": series.world_daily,
    "last_seen": series.last_seen,
    "lagging_entities": series.lagging_entities,
    "duplicate_days": series.duplicate_days,
    "series_gaps": series.series_gaps,
    "reporting_per_day": series.reporting_per_day,
    "weekly_increments": series.weekly_increments,
    "peak_days": series.peak_days,
    # trends
    "calendar_series": trends.calendar_series,
    "doubling_times": trends.doubling_times,
    "forecast_confirmed": trends.forecast_confirmed,
    # snapshots
    "latest_per_entity": snapshot.latest_per_entity,
    "previous_per_entity": snapshot.previous_per_entity,
    "previous_per_entity_global": snapshot.previous_per_entity_global,
    "before_latest": snapshot.before_latest,
    "pair_snapshots": snapshot.pair_snapshots,
    "get_recent": snapshot.get_recent,
    "get_recent_as_written": snapshot.get_recent_as_written,
    "grand_total": snapshot.grand_total,
    "with_total_row": snapshot.with_total_row,
    # look-ups and checks
    "select_entity": lookup.select_entity,
    "search_countries": lookup.search_countries,
    "attach_codes": lookup.attach_codes,
    "restrict_to_feed": lookup.restrict_to_feed,
    "watchlist_lookup": lookup.watchlist_lookup,
    "cyclic_page": lookup.cyclic_page,
    "newest_facts": lookup.newest_facts,
    "ordered_history": lookup.ordered_history,
    "country_history": lookup.country_history,
    "orphan_facts": lookup.orphan_facts,
    "duplicate_countries": lookup.duplicate_countries,
    "daily_for_code": lookup.daily_for_code,
    # estimates
    "nowcast": estimates.nowcast,
    "outcome_split": estimates.outcome_split,
    "project_stock": estimates.project_stock,
    "population_share": estimates.population_share,
    "entity_population_share": estimates.entity_population_share,
    "format_report": estimates.format_report,
    "nowcast_at_ticks": estimates.nowcast_at_ticks,
    "world_nowcast_at_ticks": estimates.world_nowcast_at_ticks,
    "change_alerts_at_ticks": estimates.change_alerts_at_ticks,
    "dashboard_start": estimates.dashboard_start,
    "watchlist_cards": estimates.watchlist_cards,
    "case_fatality": estimates.case_fatality,
    "nowcast_backtest": estimates.nowcast_backtest,
    "incidence_ranking": estimates.incidence_ranking,
    "dashboard_after_refresh": estimates.dashboard_after_refresh,
    # load
    "read_entity_feed": ingest.read_entity_feed,
    "clean_entities": ingest.clean_entities,
    "feed_changes": ingest.feed_changes,
    "new_entities": ingest.new_entities,
    "sync_countries": ingest.sync_countries,
    "parse_series_payloads": ingest.parse_series_payloads,
    "clean_observations": ingest.clean_observations,
    "reject_rows": ingest.reject_rows,
    "reject_summary": ingest.reject_summary,
    "new_observations": ingest.new_observations,
    "assign_ids": ingest.assign_ids,
    "ingest_series": ingest.ingest_series,
    "ignored_revisions": ingest.ignored_revisions,
    "rebuild_daily": ingest.rebuild_daily,
    "refresh": ingest.refresh,
    "refresh_new_documents": ingest.refresh_new_documents,
    "apply_revisions": ingest.apply_revisions,
    "daily_by_bucket": ingest.daily_by_bucket,
    "active_cases": ingest.active_cases,
    "repair_countries": ingest.repair_countries,
    "match_former_names": ingest.match_former_names,
}
