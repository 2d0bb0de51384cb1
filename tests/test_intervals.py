"""Interval sums against a brute-force scan, with copies collapsed inside the shuffle."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.intervals import interval_sums

HOUR = 3_600_000_000
DAY = 24 * HOUR

# (tx_id, user_id, t, amount): small hand-made rows with the odd cases the sums must survive.
ROWS = [
    (1, "A", 0, Decimal("10.00")),
    (1, "A", 0, Decimal("10.00")),  # replayed copy: counts once
    (2, "A", 0, Decimal("10.00")),  # distinct transfer, same time and amount: counts
    (3, "A", DAY, Decimal("5.00")),  # exactly 24 h after 1 and 2: they leave its trailing window
    (4, "A", DAY - 1, Decimal("7.00")),
    (5, "A", 59_999_999, Decimal("1.00")),  # last microsecond of the first minute bucket
    (6, "A", 60_000_000, Decimal("2.00")),  # first microsecond of the next bucket
    (7, "B", 3 * DAY, None),  # null amount counts as zero
    (8, "B", 3 * DAY + HOUR, Decimal("4.00")),
    (8, "B", 3 * DAY + HOUR, Decimal("4.00")),
    (9, "C", -DAY, Decimal("3.00")),  # before the epoch
]


def _distinct():
    return sorted(set(ROWS), key=lambda r: r[0])


def _brute(lower, upper, queries):
    rows = _distinct()
    out = {}
    for qid, user, qt in queries:
        out[qid] = sum(
            (a or Decimal(0)) for _, u, t, a in rows if u == user and qt + lower < t <= qt + upper
        )
    return out


@pytest.fixture()
def data(spark):
    return spark.createDataFrame(ROWS, "tx_id long, user_id string, t long, amount_usd decimal(18,2)")


@pytest.mark.parametrize("collapse", [False, True])
def test_trailing_sums_match_brute_force(spark, data, collapse):
    source = data if collapse else data.distinct()
    got = interval_sums(
        source,
        None,
        key="user_id",
        time="t",
        values={"s": "amount_usd"},
        query_id="tx_id",
        lower=-DAY,
        upper=F.lit(0).cast("long"),
        payload=["user_id", "t"],
        collapse=collapse,
    ).collect()
    want = _brute(-DAY, 0, [(r[0], r[1], r[2]) for r in _distinct()])
    assert {r.tx_id: r.s for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("collapse", [False, True])
def test_leading_sums_over_separate_queries(spark, data, collapse):
    # Queries (deposits) include a copy and one whose user has no data rows.
    qrows = [(100, "A", -1), (100, "A", -1), (101, "A", DAY - 1), (102, "B", 3 * DAY), (103, "Z", 0)]
    queries = spark.createDataFrame(qrows, "tx_id long, user_id string, t long")
    got = interval_sums(
        data if collapse else data.distinct(),
        queries if collapse else queries.distinct(),
        key="user_id",
        time="t",
        values={"s": "amount_usd"},
        query_id="tx_id",
        lower=F.lit(0).cast("long"),
        upper=F.lit(DAY).cast("long"),
        payload=["user_id"],
        collapse=collapse,
        data_id="tx_id",
    ).collect()
    want = _brute(0, DAY, sorted(set(qrows)))
    assert {r.tx_id: (r.s or Decimal(0)) for r in got} == want
    assert len(got) == len(want)


def test_collapse_with_queries_needs_an_id(spark, data):
    with pytest.raises(ValueError):
        interval_sums(
            data, data, key="user_id", time="t", values={"s": "amount_usd"}, query_id="tx_id",
            lower=0, upper=DAY, collapse=True,
        )

