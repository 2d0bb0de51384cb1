"""Laws of the screen: independence from layout, monotone thresholds, JVM-only plans."""

from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS
from ledgerwatch.operators import rules
from ledgerwatch.sources.synthetic import synthetic_transfers
from tests.helpers import normalized


@pytest.fixture(scope="module")
def generated(spark):
    return synthetic_transfers(spark, n_users=600, days=14, seed=3).cache()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=9), salt=st.integers(min_value=0, max_value=10_000))
def test_result_ignores_row_order_and_partitioning(spark, generated, partitions, salt):
    base = normalized(rules.all_flags(generated).collect())
    shuffled = generated.orderBy(F.xxhash64(F.col("tx_id"), F.lit(salt))).repartition(partitions)
    assert normalized(rules.all_flags(shuffled).collect()) == base


def _users(df):
    return {r.user_id for r in df.select("user_id").distinct().collect()}


@pytest.mark.parametrize(
    "rule,field,higher",
    [
        (rules.large_transactions, "large_tx_usd", Decimal("250000.00")),
        (rules.rapid_fire, "rapid_fire_per_day", 7),
        (rules.high_velocity, "velocity_24h_usd", Decimal("3000000.00")),
        (rules.shared_addresses, "shared_min_users", 8),
    ],
)
def test_raising_a_threshold_never_adds_a_user(generated, rule, field, higher):
    strict = replace(DEFAULT_THRESHOLDS, **{field: higher})
    assert _users(rule(generated, strict)) <= _users(rule(generated, DEFAULT_THRESHOLDS))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_run_without_python_or_single_partition_steps(generated):
    plan = _plan(rules.all_flags(generated))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "SinglePartition"):
        assert marker not in plan


def test_large_threshold_reaches_the_scan(spark, small_dir):
    from ledgerwatch import jobs

    plan = _plan(jobs.large_transactions(spark, small_dir))
    assert "GreaterThanOrEqual(amount_usd,100000.00)" in plan
    assert "name:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_interval_sums_collapse_copies_without_a_shuffle_of_their_own(spark, small_dir):
    import re

    from ledgerwatch import jobs

    for name in ("trailing_24h_outflow", "pass_through_candidates"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        # Copies are removed after the (user, day) repartition, so no exchange hashes whole rows by tx_id.
        assert keys and not any(k.startswith("tx_id") for k in keys), keys
        assert "REPARTITION_BY_COL" in plan


def _shuffled_by(df):
    import re

    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(df))


def test_trailing_sums_shuffle_the_ledger_once(spark, small_dir):
    from ledgerwatch import jobs

    assert len(_shuffled_by(jobs.trailing_24h_outflow(spark, small_dir))) == 1


def test_evidence_collapses_copies_only_in_the_supporting_rows(spark, small_dir):
    from ledgerwatch import jobs

    keys = _shuffled_by(jobs.alert_evidence_transfers(spark, small_dir))
    assert keys and not any(k.startswith("tx_id") and "to_address" in k for k in keys), keys
