"""Jobs: each reads the input tables under `base_dir` and returns its result.

Every job takes `(spark, base_dir)` where `base_dir` holds `routes`,
`route_slots`, `traffic_log`, `probe_responses` and `legacy_log` as Parquet.
Jobs that publish a table write it to their output location (see
`travel_analytics.session.output_location`) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from travel_analytics.operators import (
    audit,
    cleaning,
    daily,
    dashboard,
    digests,
    features,
    probes,
    ranking,
    recovery,
    rollups,
    slots,
    statistics,
)
from travel_analytics.session import output_location, materialize
from travel_analytics.sources.outputs import append_new, read_appended, write_and_read, write_parquet
from travel_analytics.sources.tables import read_table

# The probe feed's span, used when planning requests to check for replies.
FEED_START, FEED_END = "2025-06-01", "2025-12-31"


def _log(spark, base_dir):
    return read_table(spark, base_dir, "traffic_log")


def _clean(spark, base_dir) -> DataFrame:
    return cleaning.clean_observations(_log(spark, base_dir))


def _clean_once(spark, base_dir) -> DataFrame:
    """The clean table computed once, for plans that read it in several branches."""
    return materialize(_clean(spark, base_dir))


def _prepared(spark, base_dir) -> DataFrame:
    return features.prepare_observations(_clean_once(spark, base_dir))


def _banded(spark, base_dir) -> DataFrame:
    return features.banded_observations(_clean_once(spark, base_dir))


def _daily(spark, base_dir) -> DataFrame:
    return daily.daily_summary(_clean(spark, base_dir))


# --- cleaning, features and the daily table -------------------------------------------

def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw log and write the clean table."""
    return write_and_read(_clean(spark, base_dir), output_location(spark, "clean"))


def prepare_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add features to every clean row and write the prepared table."""
    return write_and_read(_prepared(spark, base_dir), output_location(spark, "prepared"))


def build_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise clean rows per route and date and write the daily table."""
    return write_and_read(_daily(spark, base_dir), output_location(spark, "daily"))


def merge_legacy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continue the daily table with the dates that only the older log holds, and write it."""
    history = daily.daily_history(_daily(spark, base_dir), read_table(spark, base_dir, "legacy_log"))
    return write_and_read(history, output_location(spark, "daily_history"))


def validate_log_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the required columns the legacy log lacks."""
    return audit.validate_log_schema(spark, read_table(spark, base_dir, "legacy_log"))


def compact_raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the raw log without replayed appends."""
    return write_and_read(audit.compact_raw_log(_log(spark, base_dir)),
                          output_location(spark, "compact_log"))


# --- rankings and dashboard --------------------------------------------------------------

def worst_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.worst_days(_daily(spark, base_dir))


def worst_days_all_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.worst_days_all_routes(_daily(spark, base_dir))


def latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.latest_records(_clean(spark, base_dir))


def most_congested_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.most_congested_routes(_clean(spark, base_dir))


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean_once(spark, base_dir)
    return dashboard.dashboard_kpis(features.banded_observations(clean), clean)


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.outlier_rows(_banded(spark, base_dir))


def outlier_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean_once(spark, base_dir)
    return dashboard.outlier_timeline(
        daily.daily_summary(clean),
        dashboard.outlier_rows(features.banded_observations(clean)))


def rolling_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.rolling_trend(_daily(spark, base_dir))


def zero_filled_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.zero_filled_means(_log(spark, base_dir))


# --- slots and weekdays ------------------------------------------------------------------

def best_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.best_slot(_clean(spark, base_dir))


def ranked_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.ranked_slots(_clean(spark, base_dir))


def best_slot_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.best_slot_by_weekday(_clean(spark, base_dir))


def departure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.departure_profile(_clean(spark, base_dir))


def weekday_slot_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.weekday_slot_means(_clean(spark, base_dir))


def weekday_slot_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.weekday_slot_matrix(_clean(spark, base_dir))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.weekday_profile(_clean(spark, base_dir))


def latest_safe_departure(spark: SparkSession, base_dir: str) -> DataFrame:
    return slots.latest_safe_departure(_clean(spark, base_dir))


# --- roll-ups ----------------------------------------------------------------------------

def monthly_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.monthly_route_summary(_clean(spark, base_dir))


def weekly_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.weekly_route_summary(_daily(spark, base_dir))


def route_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.route_completeness(_daily(spark, base_dir))


def incomplete_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.incomplete_days(_daily(spark, base_dir))


def network_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.network_daily_summary(_clean(spark, base_dir))


def year_over_year_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.year_over_year_monthly(_clean(spark, base_dir))


def congestion_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.congestion_mix(_banded(spark, base_dir))


# --- thresholds and statistics -----------------------------------------------------------

def route_travel_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.travel_thresholds(_clean(spark, base_dir))


def approx_route_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.approx_route_quantiles(_clean(spark, base_dir))


def approx_congestion_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.approx_congestion_levels(_clean_once(spark, base_dir))


def score_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.score_regression(_clean(spark, base_dir))


def regression_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.regression_band(_clean(spark, base_dir))


def weekday_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.weekday_box_stats(_clean_once(spark, base_dir))


def weekday_fliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.weekday_fliers(_clean_once(spark, base_dir))


def weekday_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.weekday_distribution(_log(spark, base_dir))


def weekday_means_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.group_means_ci(_log(spark, base_dir), "day")


def slot_weekday_means_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.group_means_ci(_log(spark, base_dir), "departure", "day")


def slot_means_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics.group_means_ci(_log(spark, base_dir), "departure")


# --- log quality ------------------------------------------------------------------------

def log_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.log_quality_report(_log(spark, base_dir))


def superseded_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.superseded_readings(_log(spark, base_dir))


def orphan_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.orphan_log_rows(_log(spark, base_dir), read_table(spark, base_dir, "routes"))


def weekday_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.weekday_codes(_log(spark, base_dir))


def score_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.score_consistency_check(_clean(spark, base_dir),
                                         read_table(spark, base_dir, "routes"))


def baseline_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-flowing probes per route and month against the configured baseline."""
    return audit.baseline_drift(_clean(spark, base_dir), read_table(spark, base_dir, "routes"))


def validate_slot_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.validate_slot_config(read_table(spark, base_dir, "route_slots"))


def unconfigured_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.unconfigured_slots(_clean(spark, base_dir),
                                    read_table(spark, base_dir, "route_slots"))


def missing_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.missing_probes(_clean_once(spark, base_dir),
                                read_table(spark, base_dir, "route_slots"))


# --- probe feed ---------------------------------------------------------------------------

def _responses(spark, base_dir):
    return read_table(spark, base_dir, "probe_responses")


def probe_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_durations(_responses(spark, base_dir))


def probe_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_rejects(_responses(spark, base_dir))


def ingest_probe_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append accepted replies to a log table and quarantine the rejects; return the log rows."""
    responses = _responses(spark, base_dir)
    routes = read_table(spark, base_dir, "routes")
    location = output_location(spark, "ingest")
    log_path, quarantine_path = f"{location}/log", f"{location}/quarantine"
    log_rows = probes.ingest_probe_responses(responses, routes)
    append_new(log_rows, log_path)
    append_new(probes.probe_rejects(responses), quarantine_path)
    return read_appended(spark, log_path, log_rows.schema)


def probe_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_outcome_summary(_responses(spark, base_dir))


def latest_probe_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.latest_probe_per_request(_responses(spark, base_dir))


def plan_probe_requests(spark: SparkSession, base_dir: str,
                        start: str = "2026-01-05", end: str = "2026-01-16") -> DataFrame:
    return probes.plan_probe_requests(read_table(spark, base_dir, "routes"),
                                      read_table(spark, base_dir, "route_slots"), start, end)


def unanswered_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    planned = plan_probe_requests(spark, base_dir, FEED_START, FEED_END)
    return probes.unanswered_requests(planned, _responses(spark, base_dir))


def probe_fetch_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_fetch_offsets(_responses(spark, base_dir),
                                      read_table(spark, base_dir, "routes"))


def log_probe_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = probes.latest_probe_per_request(_responses(spark, base_dir))
    return probes.log_probe_reconciliation(latest, _clean(spark, base_dir))


def probe_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table built from the probe feed alone (ingest, clean, summarise); written."""
    log_rows = probes.ingest_probe_responses(_responses(spark, base_dir),
                                             read_table(spark, base_dir, "routes"))
    summary = daily.daily_summary(cleaning.clean_observations(log_rows))
    return write_and_read(summary, output_location(spark, "probe_daily"))


def route_slot_reliability(spark: SparkSession, base_dir: str, end: str = FEED_END) -> DataFrame:
    """Share of each slot's planned probes, from the route's first reply to `end`, that were observed."""
    return recovery.route_slot_reliability(
        read_table(spark, base_dir, "routes"), read_table(spark, base_dir, "route_slots"),
        _responses(spark, base_dir), _clean(spark, base_dir), end)


def recover_lost_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append readings that the log lost to its continuation; return the appended rows."""
    lost = recovery.lost_observations(_responses(spark, base_dir), read_table(spark, base_dir, "routes"),
                                      _clean(spark, base_dir))
    log_path = output_location(spark, "recovered_log")
    append_new(lost, log_path)
    return read_appended(spark, log_path, lost.schema)


def rescore_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write measured baselines, one row per route, and the log rescored with them."""
    location = output_location(spark, "rescored")
    baselines = write_and_read(
        recovery.measured_baselines(_responses(spark, base_dir), read_table(spark, base_dir, "routes")),
        f"{location}/baselines")
    return write_and_read(recovery.rescored(_clean(spark, base_dir), baselines), f"{location}/scores")


# --- arrival order ------------------------------------------------------------------------

def probe_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest messages for every trigger-slot row, written to an outbox table."""
    outbox = output_location(spark, "outbox")
    write_parquet(digests.probe_digests(_log(spark, base_dir)), outbox)
    return spark.read.parquet(outbox)


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows per route by how many days after their date they arrived."""
    return audit.late_arrival_profile(_log(spark, base_dir), read_table(spark, base_dir, "routes"))


def log_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    return digests.log_tail(_log(spark, base_dir))


# --- resampling and stored outputs ---------------------------------------------------------

def bootstrap_confidence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poisson-bootstrap bands around each route's score regression and mean travel times."""
    from travel_analytics.operators.bootstrap import bootstrap_confidence_bands as bands
    return bands(_clean_once(spark, base_dir))


def refresh_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build (or reuse) the prepared and daily tables at the output location; report row counts."""
    from travel_analytics.plans.refresh import refresh_outputs as refresh
    return refresh(spark, _log(spark, base_dir), output_location(spark, "outputs"))
