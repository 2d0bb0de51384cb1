"""Scenario runs against the rules run with each scenario's thresholds as literals."""

import pytest

from ledgerwatch.config import Thresholds
from ledgerwatch.operators import rules
from ledgerwatch.plans import scenarios
from ledgerwatch.sources import ledger
from tests.helpers import normalized


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    t = ledger.read_transfers(spark, f"{odd_dir}/transfers.parquet")
    s = ledger.read_rule_settings(spark, f"{odd_dir}/rule_settings.parquet")
    flags = scenarios.scenario_flags(t, s).cache()
    return t, s, flags


def _thresholds(row):
    return Thresholds(
        large_tx_usd=row.large_tx_usd,
        band_lo_usd=row.band_lo_usd,
        band_hi_usd=row.band_hi_usd,
        rapid_fire_per_day=row.rapid_fire_per_day,
        velocity_24h_usd=row.velocity_24h_usd,
        shared_min_users=row.shared_min_users,
        pass_window_hours=row.pass_window_hours,
        pass_min_deposit_usd=row.pass_min_deposit_usd,
        pass_ratio_lo=row.pass_ratio_lo,
        pass_ratio_hi=row.pass_ratio_hi,
    )


@pytest.mark.parametrize(
    "name", ["default", "band_85k_100k", "rapid_fire_3", "shared_min_3", "pass_window_48h", "strict_all"]
)
def test_scenario_matches_literal_thresholds(inputs, name):
    t, s, flags = inputs
    row = s.filter(s.scenario_name == name).collect()[0]
    want = normalized(rules.all_flags(t, _thresholds(row)).collect())
    got = normalized(flags.filter(flags.scenario_id == row.scenario_id).drop("scenario_id").collect())
    assert got == want


def test_sweep_and_diff_are_consistent(inputs):
    t, s, flags = inputs
    sweep = scenarios.threshold_sweep(flags, s).collect()
    assert len(sweep) == 6 * s.count()
    counted = {(r.scenario_id, r.rule): r.n_alerts for r in sweep}
    actual = {(r.scenario_id, r.rule): r["count"] for r in flags.groupBy("scenario_id", "rule").count().collect()}
    assert all(counted[k] == v for k, v in actual.items())
    assert sum(counted.values()) == sum(actual.values())
    held = {(r.scenario_id, r.user_id, r.rule) for r in flags.select("scenario_id", "user_id", "rule").distinct().collect()}
    default = {(u, r) for sid, u, r in held if sid == 1}
    diff = {(r.scenario_id, r.user_id, r.rule): r.change for r in scenarios.scenario_flag_diff(flags, s).collect()}
    for sid in {r.scenario_id for r in s.collect()} - {1}:
        mine = {(u, r) for x, u, r in held if x == sid}
        for u, r in mine - default:
            assert diff[(sid, u, r)] == "added"
        for u, r in default - mine:
            assert diff[(sid, u, r)] == "removed"
    assert len(diff) == sum(
        len({(u, r) for x, u, r in held if x == sid} ^ default) for sid in {r.scenario_id for r in s.collect()} - {1}
    )


def test_amounts_that_no_scenario_accepts_are_left_out_first(spark):
    from ledgerwatch.plans.scenarios import _between

    rows = spark.createDataFrame([(1, 10), (2, 50), (3, 79), (4, 80), (5, None)], "tx_id long, amount_usd int")
    settings = spark.createDataFrame([(50, 60), (70, 80)], "lo int, hi int")
    assert {r.tx_id for r in _between(rows, settings, "lo").collect()} == {2, 3, 4}
    assert {r.tx_id for r in _between(rows, settings, "lo", "hi").collect()} == {2, 3}


def test_scenarios_with_the_same_thresholds_are_screened_once(inputs):
    t, s = inputs[:2]
    for rule in (scenarios.scenario_large, scenarios.scenario_structuring, scenarios.scenario_pass_through):
        plan = rule(t, s)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(scenario_id" not in plan
