"""Boundary cases of every rule on a small hand-built ledger, compared in full text.

The ledger is made up for the test: each user pins down one edge of a rule
(inclusive thresholds, window edges, half-even rounding, tie-breaks).
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerwatch import schema
from ledgerwatch.operators import rules
from tests.helpers import normalized

LEDGER_CSV = """
tx_id,user_id,direction,amount_usd,to_address,timestamp
1,L1,deposit,100000.00,,2026-06-01 00:00:00
2,L2,deposit,100001.00,,2026-06-01 00:00:00
3,L2,withdrawal,100002.50,,2026-06-05 00:00:00
4,S1,deposit,90000.00,,2026-06-01 00:00:00
5,S1,withdrawal,99999.99,,2026-06-13 00:00:00
6,S2,deposit,89999.99,,2026-06-01 00:00:00
7,S2,deposit,95000.00,,2026-06-02 00:00:00
8,S2,deposit,100000.00,,2026-06-03 00:00:00
9,S3,deposit,91000.00,,2026-06-06 00:00:00
10,S3,deposit,92000.00,,2026-06-05 00:00:00
11,S3,deposit,93000.00,,2026-06-04 00:00:00
12,S3,deposit,94000.00,,2026-06-03 00:00:00
13,S3,deposit,95000.00,,2026-06-02 00:00:00
14,S3,deposit,96000.00,,2026-06-01 00:00:00
15,R1,withdrawal,10.00,,2026-06-01 00:00:00
16,R1,withdrawal,10.00,,2026-06-01 01:00:00
17,R1,withdrawal,10.00,,2026-06-01 02:00:00
18,R1,withdrawal,10.00,,2026-06-01 03:00:00
19,R1,withdrawal,10.00,,2026-06-01 04:00:00
20,R1,deposit,10.00,,2026-06-01 05:00:00
21,R2,withdrawal,10.00,,2026-06-01 00:00:00
22,R2,withdrawal,10.00,,2026-06-01 01:00:00
23,R2,withdrawal,10.00,,2026-06-01 02:00:00
24,R2,withdrawal,10.00,,2026-06-01 03:00:00
25,R2,withdrawal,10.00,,2026-06-01 04:00:00
26,R2,withdrawal,10.00,,2026-06-01 05:00:00
27,R2,withdrawal,10.00,,2026-06-03 00:00:00
28,R2,withdrawal,10.00,,2026-06-03 01:00:00
29,R2,withdrawal,10.00,,2026-06-03 02:00:00
30,R2,withdrawal,10.00,,2026-06-03 03:00:00
31,R2,withdrawal,10.00,,2026-06-03 04:00:00
32,R2,withdrawal,10.00,,2026-06-03 05:00:00
33,R3,withdrawal,10.00,,2026-06-01 23:57:00
34,R3,withdrawal,10.00,,2026-06-01 23:58:00
35,R3,withdrawal,10.00,,2026-06-01 23:59:00
36,R3,withdrawal,10.00,,2026-06-02 00:00:00
37,R3,withdrawal,10.00,,2026-06-02 00:01:00
38,R3,withdrawal,10.00,,2026-06-02 00:02:00
39,V1,withdrawal,600000.00,,2026-06-01 12:00:00
40,V1,withdrawal,400000.00,,2026-06-02 12:00:00
41,V2,withdrawal,600000.00,,2026-06-01 12:00:00
42,V2,withdrawal,400000.00,,2026-06-02 11:59:59.999999
43,V3,withdrawal,500000.00,,2026-06-01 00:00:00
44,V3,withdrawal,500000.00,,2026-06-01 00:00:00
45,V3,withdrawal,10.00,,2026-06-09 00:00:00
46,A1,withdrawal,10.00,TXXXXXXXXX01,2026-06-01 00:00:00
47,A2,withdrawal,10.00,TXXXXXXXXX01,2026-06-01 00:00:00
48,A3,withdrawal,10.00,TXXXXXXXXX01,2026-06-01 00:00:00
49,A4,withdrawal,10.00,TXXXXXXXXX01,2026-06-01 00:00:00
50,A5,withdrawal,10.00,TXXXXXXXXX01,2026-06-01 00:00:00
51,A1,withdrawal,10.00,TYYYYYYYYY02,2026-06-02 00:00:00
52,A2,withdrawal,10.00,TYYYYYYYYY02,2026-06-02 00:00:00
53,A3,withdrawal,10.00,TYYYYYYYYY02,2026-06-02 00:00:00
54,A4,withdrawal,10.00,TYYYYYYYYY02,2026-06-02 00:00:00
55,A5,withdrawal,10.00,TYYYYYYYYY02,2026-06-02 00:00:00
56,A1,withdrawal,10.00,TZZZZZZZZZ03,2026-06-03 00:00:00
57,A1,withdrawal,10.00,TZZZZZZZZZ03,2026-06-03 00:00:00
58,A2,withdrawal,10.00,TZZZZZZZZZ03,2026-06-03 00:00:00
59,A3,withdrawal,10.00,TZZZZZZZZZ03,2026-06-03 00:00:00
60,A4,withdrawal,10.00,TZZZZZZZZZ03,2026-06-03 00:00:00
61,A5,deposit,10.00,TZZZZZZZZZ03,2026-06-03 00:00:00
62,P1,deposit,50000.00,,2026-06-01 00:00:00
63,P1,withdrawal,40000.00,,2026-06-02 00:00:00
64,P2,deposit,60000.00,,2026-06-01 00:00:00
65,P2,withdrawal,60000.00,,2026-06-01 00:00:00
66,P3,deposit,49999.99,,2026-06-01 00:00:00
67,P3,withdrawal,49999.99,,2026-06-01 01:00:00
68,P4,deposit,50000.00,,2026-06-01 00:00:00
69,P4,withdrawal,75000.00,,2026-06-01 01:00:00
70,P5,deposit,50000.00,,2026-06-01 00:00:00
71,P5,withdrawal,75000.01,,2026-06-01 01:00:00
72,P6,deposit,64000.00,,2026-06-01 00:00:00
73,P6,withdrawal,72000.00,,2026-06-01 01:00:00
74,P6,deposit,64000.00,,2026-06-05 00:00:00
75,P6,withdrawal,56000.00,,2026-06-05 01:00:00
76,P7,deposit,50000.00,,2026-06-01 00:00:00
77,P7,deposit,60000.00,,2026-06-01 01:00:00
78,P7,withdrawal,25000.00,,2026-06-01 02:00:00
79,P7,withdrawal,35000.00,,2026-06-01 03:00:00
80,M1,deposit,95000.00,,2026-06-01 00:00:00
81,M1,withdrawal,95000.00,,2026-06-01 01:00:00
"""

SEVERITY = {"LARGE_TRANSACTION": "MEDIUM", "SHARED_ADDRESS": "CRITICAL"}

EXPECTED_FLAGS = [
    ('L1', 'LARGE_TRANSACTION', '1 transaction(s) >= $100,000', 'max $100,000, total $100,000'),
    ('L2', 'LARGE_TRANSACTION', '2 transaction(s) >= $100,000', 'max $100,002, total $200,004'),
    ('S2', 'LARGE_TRANSACTION', '1 transaction(s) >= $100,000', 'max $100,000, total $100,000'),
    ('V1', 'LARGE_TRANSACTION', '2 transaction(s) >= $100,000', 'max $600,000, total $1,000,000'),
    ('V2', 'LARGE_TRANSACTION', '2 transaction(s) >= $100,000', 'max $600,000, total $1,000,000'),
    ('V3', 'LARGE_TRANSACTION', '2 transaction(s) >= $100,000', 'max $500,000, total $1,000,000'),
    ('M1', 'STRUCTURING', '2 transactions in the $90,000-$100,000 band (just below threshold)', 'amounts: $95,000, $95,000'),
    ('S1', 'STRUCTURING', '2 transactions in the $90,000-$100,000 band (just below threshold)', 'amounts: $90,000, $100,000'),
    ('S3', 'STRUCTURING', '6 transactions in the $90,000-$100,000 band (just below threshold)', 'amounts: $96,000, $95,000, $94,000, $93,000, $92,000'),
    ('R2', 'RAPID_FIRE', 'up to 6 withdrawals in a single day (> 5)', 'busiest day: 2026-06-01'),
    ('V2', 'HIGH_VELOCITY', '24h outflow reached $1,000,000 (>= $1,000,000)', 'total period outflow $1,000,000'),
    ('V3', 'HIGH_VELOCITY', '24h outflow reached $1,000,000 (>= $1,000,000)', 'total period outflow $1,000,010'),
    ('A1', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TXXXXXXXXX… shared by 5 users'),
    ('A1', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TYYYYYYYYY… shared by 5 users'),
    ('A2', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TXXXXXXXXX… shared by 5 users'),
    ('A2', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TYYYYYYYYY… shared by 5 users'),
    ('A3', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TXXXXXXXXX… shared by 5 users'),
    ('A3', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TYYYYYYYYY… shared by 5 users'),
    ('A4', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TXXXXXXXXX… shared by 5 users'),
    ('A4', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TYYYYYYYYY… shared by 5 users'),
    ('A5', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TXXXXXXXXX… shared by 5 users'),
    ('A5', 'SHARED_ADDRESS', 'withdrew to address used by 5 distinct users (possible mixer/P2P exchanger)', 'address TYYYYYYYYY… shared by 5 users'),
    ('M1', 'PASS_THROUGH', '$95,000 deposit forwarded out within 24h ($95,000, 100%)', 'deposit at 2026-06-01 00:00 -> 100% sent on (possible layering)'),
    ('P1', 'PASS_THROUGH', '$50,000 deposit forwarded out within 24h ($40,000, 80%)', 'deposit at 2026-06-01 00:00 -> 80% sent on (possible layering)'),
    ('P4', 'PASS_THROUGH', '$50,000 deposit forwarded out within 24h ($75,000, 150%)', 'deposit at 2026-06-01 00:00 -> 150% sent on (possible layering)'),
    ('P6', 'PASS_THROUGH', '$64,000 deposit forwarded out within 24h ($72,000, 112%)', 'deposit at 2026-06-01 00:00 -> 112% sent on (possible layering)'),
    ('P7', 'PASS_THROUGH', '$60,000 deposit forwarded out within 24h ($60,000, 100%)', 'deposit at 2026-06-01 01:00 -> 100% sent on (possible layering)'),
]

EXPECTED_SCORES = {
    **{u: (16, 2, "SHARED_ADDRESS") for u in ("A1", "A2", "A3", "A4", "A5")},
    "M1": (8, 2, "PASS_THROUGH"),
    "V2": (6, 2, "HIGH_VELOCITY"),
    "V3": (6, 2, "HIGH_VELOCITY"),
    **{u: (4, 1, "PASS_THROUGH") for u in ("P1", "P4", "P6", "P7")},
    "R2": (4, 1, "RAPID_FIRE"),
    "S1": (4, 1, "STRUCTURING"),
    "S3": (4, 1, "STRUCTURING"),
    **{u: (2, 1, "LARGE_TRANSACTION") for u in ("L1", "L2", "S2", "V1")},
}


def _parse(line):
    tx, user, direction, amount, address, ts = line.split(",")
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in ts else "%Y-%m-%d %H:%M:%S"
    t = dt.datetime.strptime(ts, fmt)
    return (int(tx), user, None, direction, None, Decimal(amount), address or None, t, t)


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [_parse(x) for x in LEDGER_CSV.strip().splitlines()[1:]]
    # Every row delivered twice, to check that replays count once.
    return spark.createDataFrame(rows + rows, schema.TRANSFERS)


def test_flags(boundary):
    got = normalized(rules.all_flags(boundary).collect())
    want = normalized(
        (u, r, SEVERITY.get(r, "HIGH"), d, e) for u, r, d, e in EXPECTED_FLAGS
    )
    assert got == want


def test_session_time_zone_does_not_matter(spark, boundary):
    before = normalized(rules.all_flags(boundary).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = normalized(rules.all_flags(boundary).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_exact_ratio_edge_fires(spark):
    # 40,000.04 of 50,000.05 is exactly 0.8.
    t = dt.datetime(2026, 6, 1)
    rows = [
        (1, "X1", None, "deposit", None, Decimal("50000.05"), None, t, t),
        (2, "X1", None, "withdrawal", None, Decimal("40000.04"), "TADDR", t + dt.timedelta(hours=1), t),
    ]
    df = spark.createDataFrame(rows, schema.TRANSFERS)
    assert rules.pass_through(df).count() == 1


def test_marked_ledger_skips_collapse_with_same_result(spark, boundary):
    from ledgerwatch.sources import ledger

    unique = ledger.transactions(boundary)
    marked = ledger.mark_collapsed(unique)
    assert ledger.is_collapsed(marked.filter("amount_usd > 0").select("tx_id", "user_id"))
    assert not ledger.is_collapsed(unique)
    assert normalized(rules.all_flags(marked).collect()) == normalized(rules.all_flags(boundary).collect())


@pytest.mark.parametrize("marks", [1, 7, 1 << 22])
def test_only_replayed_transfers_are_shuffled_to_collapse_them(spark, boundary, monkeypatch, marks):
    from ledgerwatch.sources import ledger

    monkeypatch.setattr(ledger, "REPLAY_MARKS", marks)
    copies = boundary.unionAll(boundary.limit(3))
    unique = ledger.transactions(copies)
    assert normalized(unique.collect()) == normalized(boundary.distinct().collect())
    assert "LeftAnti" in unique._jdf.queryExecution().executedPlan().toString()
