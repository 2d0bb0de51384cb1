"""Query entry points: each takes a session and the folder holding the tables
(``transfers.parquet``, ``accounts.parquet`` ...) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schema
from ledgerwatch.operators import (
    approx,
    calibration,
    evidence,
    exposure,
    graph,
    measures,
    profiles,
    quality,
    reports,
    rules,
    scoring,
)
from ledgerwatch.plans import cases, feed_run, history, monitoring, scenarios, snapshots, weekly
from ledgerwatch.session import checkpoint_dir
from ledgerwatch.streaming import monitor
from ledgerwatch.sources import feed, ledger
from ledgerwatch.sources.ledger import table_path

# Cut-offs of the point-in-time views: the daily run of 2026-06-15 and the one before.
AS_OF_CUTOFF = dt.datetime(2026, 6, 15)
PREVIOUS_CUTOFF = dt.datetime(2026, 6, 14)


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_transfers(spark, table_path(data_dir, "transfers"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger, one row per transfer."""
    return ledger.transactions(_transfers(spark, data_dir))


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.large_transactions(_transfers(spark, data_dir))


def structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.structuring(_transfers(spark, data_dir))


def rapid_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rapid_fire(_transfers(spark, data_dir))


def high_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.high_velocity(_transfers(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.shared_addresses(_transfers(spark, data_dir))


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.pass_through(_transfers(spark, data_dir))


def all_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.all_flags(_transfers(spark, data_dir))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.risk_scores(rules.all_flags(_transfers(spark, data_dir)))


def monitoring_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _transfers(spark, data_dir)
    return reports.monitoring_kpis(t, rules.all_flags(t))


def alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_rule(rules.all_flags(_transfers(spark, data_dir)))


def rule_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rule_severity(rules.all_flags(_transfers(spark, data_dir)))


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_risk_users(scoring.risk_scores(rules.all_flags(_transfers(spark, data_dir))))


def daily_withdrawal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.daily_withdrawals(_transfers(spark, data_dir))


def peak_24h_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.peak_outflow(_transfers(spark, data_dir))


def trailing_24h_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.trailing_outflow(_transfers(spark, data_dir)).select(
        "tx_id", "user_id", "timestamp", "window_usd", "window_count"
    )


def address_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.address_user_counts(_transfers(spark, data_dir))


def fund_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.fund_flow_edges(_transfers(spark, data_dir))


def pass_through_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.pass_through_candidates(_transfers(spark, data_dir))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_accounts(spark, table_path(data_dir, "accounts"))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_case_reviews(spark, table_path(data_dir, "case_reviews"))


def _output_dir(spark: SparkSession, job: str) -> str:
    """Fixed output folder of a job under the shared checkpoint folder; reruns replace it."""
    return f"{checkpoint_dir(spark)}/ledgerwatch/{job}"


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_report(_transfers(spark, data_dir))


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_validation(_transfers(spark, data_dir))


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_quality_summary(_transfers(spark, data_dir))


def orphan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_transfers(_transfers(spark, data_dir), _accounts(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_transfers(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_lag_quantiles(_transfers(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_activity_summary(_transfers(spark, data_dir))


def user_rule_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_rule_measures(_transfers(spark, data_dir))


def flagged_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scoring.risk_scores(rules.all_flags(_transfers(spark, data_dir)))
    return profiles.flagged_user_profiles(scores, _accounts(spark, data_dir))


def alerts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = rules.all_flags(_transfers(spark, data_dir))
    return profiles.alerts_by_country(flags, _accounts(spark, data_dir))


def user_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_rule_matrix(rules.all_flags(_transfers(spark, data_dir)))


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = rules.all_flags(_transfers(spark, data_dir))
    return profiles.rule_precision(flags, _reviews(spark, data_dir))


def flags_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.flags_as_of(_transfers(spark, data_dir), AS_OF_CUTOFF)


def alert_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.alert_delta(_transfers(spark, data_dir), PREVIOUS_CUTOFF, AS_OF_CUTOFF)


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_arrival_impact(_transfers(spark, data_dir))


def approx_address_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_address_user_counts(_transfers(spark, data_dir))


def approx_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_shared_addresses(_transfers(spark, data_dir))


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_kpis(_transfers(spark, data_dir))


def approx_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_addresses(_transfers(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ledger, alerts and scores as CSV; returns the alerts read back."""
    return monitoring.export_csv(spark, _transfers(spark, data_dir), _output_dir(spark, "csv_export"))


def monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitoring job; returns the scores read back from its output."""
    return monitoring.monitoring_run(
        spark, table_path(data_dir, "transfers"), _output_dir(spark, "monitoring_run")
    )


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_feed(spark, table_path(data_dir, "transfer_feed"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_quarantine(_feed(spark, data_dir))


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine and the typed feed transfers; returns the latter read back."""
    out = _output_dir(spark, "ledger_ingest")
    lines = _feed(spark, data_dir)
    monitoring.write_table(feed.feed_quarantine(lines), f"{out}/quarantine")
    monitoring.write_table(feed.feed_transfers(lines), f"{out}/transfers")
    return ledger.read_transfers(spark, f"{out}/transfers")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ledger merged with the validated feed; returns it read back."""
    out = _output_dir(spark, "ledger_upsert")
    merged = feed.upsert_ledger(_transfers(spark, data_dir), feed.feed_transfers(_feed(spark, data_dir)))
    monitoring.write_table(merged, f"{out}/ledger")
    return ledger.read_transfers(spark, f"{out}/ledger")


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.address_clusters(_transfers(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _transfers(spark, data_dir)
    scores = scoring.risk_scores(rules.all_flags(t))
    return graph.cluster_summary(t, graph.address_clusters(t), scores)


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_rule_settings(spark, table_path(data_dir, "rule_settings"))


def scenario_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.scenario_flags(_transfers(spark, data_dir), _settings(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = _settings(spark, data_dir)
    flags = scenarios.scenario_flags(_transfers(spark, data_dir), settings)
    return scenarios.threshold_sweep(flags, settings)


def scenario_flag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = _settings(spark, data_dir)
    flags = scenarios.scenario_flags(_transfers(spark, data_dir), settings)
    return scenarios.scenario_flag_diff(flags, settings)


def scenario_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes scores partitioned by scenario; returns them read back."""
    out = f"{_output_dir(spark, 'scenario_monitoring_run')}/scores"
    flags = scenarios.scenario_flags(_transfers(spark, data_dir), _settings(spark, data_dir))
    scores = scenarios.scenario_scores(flags)
    scores.write.mode("overwrite").partitionBy("scenario_id").parquet(out)
    return spark.read.schema(scores.schema).parquet(out).select(*scores.columns)


def incremental_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors the ledger in weekly arrival windows, measuring only the days and
    addresses each window touches; returns the alerts after the last window.

    Each folder of tables has a state of its own, which later calls go on with."""
    state = f"{_output_dir(spark, 'incremental_monitoring')}/user-totals/{_folder_key(data_dir)}"
    out = monitor.incremental_alerts(
        spark,
        _transfers(spark, data_dir),
        state,
        batch=dt.timedelta(days=7),
        derived={"risk_scores": ("alerts", scoring.risk_scores)},
    )
    return spark.read.schema(schema.ALERTS).parquet(out["alerts"])


def _folder_key(data_dir: str) -> str:
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def alert_evidence_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.alert_evidence_transfers(_transfers(spark, data_dir))


def review_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerwatch.operators import model

    return model.review_outcome_model(_transfers(spark, data_dir), _reviews(spark, data_dir))


def daily_risk_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.daily_risk_snapshots(_transfers(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerwatch.operators import anomaly

    t = _transfers(spark, data_dir)
    return anomaly.anomaly_scores(t, scoring.risk_scores(rules.all_flags(t)))


def alert_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the runs of 2026-06-14, 2026-06-15 and the full ledger into an alert store.

    Each folder of tables has a store of its own, which later calls go on with.
    """
    from ledgerwatch.plans import alert_store

    t = _transfers(spark, data_dir)
    latest = t.agg({"ingested_at": "max"}).first()[0]
    runs = [(cut, history.flags_as_of(t, cut)) for cut in (PREVIOUS_CUTOFF, AS_OF_CUTOFF)]
    if latest is not None:
        runs.append((latest, rules.all_flags(t)))
    store = f"{_output_dir(spark, 'alert_store_upsert')}/{_folder_key(data_dir)}"
    return alert_store.upsert_runs(spark, runs, store)


def confirmed_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely users are linked to confirmed accounts through shared addresses."""
    return exposure.confirmed_exposure(_transfers(spark, data_dir), _reviews(spark, data_dir))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that each possible threshold would flag, and how reviews judged them."""
    return calibration.threshold_calibration(_transfers(spark, data_dir), _reviews(spark, data_dir))


def address_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user first paid an address, and how many had by then."""
    return measures.address_first_seen(_transfers(spark, data_dir))


def weekly_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes alerts and scores by calendar week; returns the alerts read back."""
    return weekly.weekly_run(spark, _transfers(spark, data_dir), _output_dir(spark, "weekly_monitoring_run"))


def case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a case file for every flagged user and the transfers behind it."""
    return cases.write_case_files(
        spark,
        _transfers(spark, data_dir),
        _accounts(spark, data_dir),
        _reviews(spark, data_dir),
        _output_dir(spark, "case_files"),
    )


def feed_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the landing feed into the ledger; returns each alert's copies before and after."""
    return feed_run.feed_run(
        spark, _transfers(spark, data_dir), _feed(spark, data_dir), _output_dir(spark, "feed_monitoring_run")
    )
