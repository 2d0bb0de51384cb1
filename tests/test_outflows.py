"""Rapid fire, velocity and pass-through from one shuffle of a user's transfers."""

import datetime as dt
import random
import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerwatch import schema
from ledgerwatch.config import DEFAULT_THRESHOLDS
from ledgerwatch.operators import measures as m
from ledgerwatch.operators import rules
from ledgerwatch.plans.scenarios import scenario_flags, scenario_outflows, scenario_shared
from ledgerwatch.sources import ledger


def _ledger(spark):
    # Made-up transfers on the hour, so that many lie exactly a window apart.
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(1500):
        at = start + dt.timedelta(hours=rng.randrange(24 * 12)) if rng.random() > 0.03 else None
        usd = Decimal(rng.randrange(1, 16)) * 20_000 if rng.random() > 0.05 else None
        direction = rng.choice(["withdrawal", "withdrawal", "deposit", "refund"])
        user = f"U{rng.randrange(25)}" if rng.random() > 0.02 else None
        rows.append((i, user, "n", direction, "BTC", usd, f"a{rng.randrange(60)}", at, start))
    return spark.createDataFrame(rows + rows[::3], schema.TRANSFERS)


@pytest.mark.parametrize("hours", [(24, 24), (48, 6), (5, 100)])
def test_rules_agree_together_and_alone(spark, hours):
    th = replace(DEFAULT_THRESHOLDS, velocity_window_hours=hours[0], pass_window_hours=hours[1])
    transfers = _ledger(spark)
    alone = Counter(tuple(r) for rule in rules.OUTFLOW_RULES for r in rule(transfers, th).collect())
    assert {row[1] for row in alone} == {"RAPID_FIRE", "HIGH_VELOCITY", "PASS_THROUGH"}
    assert Counter(tuple(r) for r in rules.outflow_alerts(transfers, th).collect()) == alone


def test_whole_screen_sends_withdrawals_by_time_once(spark):
    plan = rules.all_flags(_ledger(spark))._jdf.queryExecution().executedPlan().toString()
    by_user_and_time = re.findall(r"Exchange hashpartitioning\([^)]*\), REPARTITION", plan)
    assert len(by_user_and_time) == 1


def test_frequent_addresses_are_counted_exactly(spark):
    edges = [(f"a{i}", f"U{j}") for i in range(30) for j in range(i % 7)]
    found = m.shared_address_edges(spark.createDataFrame(edges, "to_address string, user_id string"), 5)
    expected = {(f"a{i}", f"U{j}", i % 7) for i in range(30) if i % 7 >= 5 for j in range(i % 7)}
    assert {tuple(r) for r in found.select("to_address", "user_id", "n_users").collect()} == expected


def test_repeated_payments_to_an_address_count_a_user_once(spark):
    # a0 is paid often by five users; a1 has one user with many payments.
    pairs = [("a0", f"U{i % 5}") for i in range(20)] + [("a1", "U1")] * 20
    pairs = spark.createDataFrame(pairs, "to_address string, user_id string")
    expected = [("a0", f"U{i}", 5) for i in range(5)]
    columns = ["to_address", "user_id", "n_users"]
    assert sorted(map(tuple, m.shared_address_edges(pairs, 5).select(*columns).collect())) == expected
    for address, found in (("a0", expected), ("a1", [])):
        hashes = pairs.filter(pairs["to_address"] == address).select(m.address_hash().alias("_hash"))
        edges = m.shared_address_edges(pairs, 5, hashes).select(*columns)
        assert sorted(map(tuple, edges.collect())) == found


def _leaves_out_addresses_where_read(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"BroadcastHashJoin \[_mark[^\n]*LeftSemi", plan) is not None


def test_payments_to_addresses_of_one_user_are_not_shuffled(spark):
    assert _leaves_out_addresses_where_read(rules.shared_addresses(_ledger(spark)))


def test_scenarios_shuffle_no_addresses_of_one_user(spark, small_dir):
    settings = ledger.read_rule_settings(spark, ledger.table_path(small_dir, "rule_settings"))
    assert _leaves_out_addresses_where_read(scenario_shared(_ledger(spark), settings))


def _shuffles_by_time(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\([^)]*\), REPARTITION", plan))


def test_scenarios_send_withdrawals_by_time_once_for_counts_and_velocity(spark, small_dir):
    settings = ledger.read_rule_settings(spark, ledger.table_path(small_dir, "rule_settings"))
    # The second one is for pass-through, whose windows differ by scenario.
    assert _shuffles_by_time(scenario_flags(_ledger(spark), settings)) == 2
    assert _shuffles_by_time(scenario_outflows(_ledger(spark), settings)) == 1
