"""Weekly runs, case files and feed runs against what the plain queries return."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerwatch import jobs, schema
from ledgerwatch.operators import rules
from ledgerwatch.operators.calibration import totals_from_above
from ledgerwatch.operators.changes import alert_copies
from ledgerwatch.plans import feed_run
from ledgerwatch.sources import ledger


def _transfers(spark, data_dir):
    return ledger.read_transfers(spark, f"{data_dir}/transfers.parquet")


def test_weeks_equal_a_run_over_their_own_rows(spark, odd_dir):
    t = _transfers(spark, odd_dir)
    found = Counter(tuple(r) for r in jobs.weekly_monitoring_run(spark, odd_dir).collect())
    expected = Counter()
    for monday in (dt.datetime(2026, 5, 25) + dt.timedelta(weeks=k) for k in range(7)):
        inside = (F.col("timestamp") >= F.lit(monday)) & (F.col("timestamp") < F.lit(monday + dt.timedelta(7)))
        expected += Counter((monday.date(), *r) for r in rules.all_flags(t.filter(inside)).collect())
    assert found == expected and len({r[0] for r in found}) > 3


def test_case_files_hold_everything_about_a_user(spark, odd_dir):
    found = {r["user_id"]: r for r in jobs.case_files(spark, odd_dir).collect()}
    scores = {r["user_id"]: r for r in jobs.risk_scores(spark, odd_dir).collect()}
    assert found.keys() == scores.keys()
    alerts, support, reviews = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in jobs.all_flags(spark, odd_dir).collect():
        alerts[r["user_id"]].append(r)
    for r in jobs.alert_evidence_transfers(spark, odd_dir).collect():
        support[r["user_id"]].add(r["tx_id"])
    for r in ledger.read_case_reviews(spark, f"{odd_dir}/case_reviews.parquet").collect():
        reviews[r["user_id"]].append(r)
    accounts = {r["user_id"]: r for r in ledger.read_accounts(spark, f"{odd_dir}/accounts.parquet").collect()}
    transfers = {r["tx_id"]: r for r in _transfers(spark, odd_dir).collect()}
    for user, r in found.items():
        assert (r["risk_score"], r["n_flags"], r["top_rule"]) == tuple(scores[user])[1:]
        assert len(r["alerts"]) == r["n_flags"]
        expected = sorted((a["rule"], a["detail"], a["evidence"]) for a in alerts[user])
        assert [(a["rule"], a["detail"], a["evidence"]) for a in r["alerts"]] == expected
        rows = [transfers[i] for i in support[user]]
        times = [t["timestamp"] for t in rows if t["timestamp"]]
        assert r["n_transfers"] == len(rows)
        assert r["evidence_usd"] == sum(t["amount_usd"] or 0 for t in rows)
        assert (r["first_at"], r["last_at"]) == (min(times, default=None), max(times, default=None))
        judged = sorted(reviews[user], key=lambda x: (x["reviewed_at"], x["review_id"]))
        assert [tuple(x) for x in r["reviews"]] == [
            (x["review_id"], x["reviewed_at"], x["outcome"], x["analyst_note"]) for x in judged
        ]
        account = accounts.get(user)
        assert (r["name"], r["status"]) == ((account["name"], account["status"]) if account else (None, None))


def test_feed_run_compares_alerts_before_and_after(spark, odd_dir, tmp_path):
    t = _transfers(spark, odd_dir)
    found = jobs.feed_monitoring_run(spark, odd_dir).collect()
    before = Counter(tuple(r) for r in rules.all_flags(t).collect())
    after = Counter(tuple(r) for r in rules.all_flags(jobs.ledger_upsert(spark, odd_dir)).collect())
    assert {tuple(r)[:5]: r["n_before"] for r in found if r["n_before"]} == before
    assert {tuple(r)[:5]: r["n_after"] for r in found if r["n_after"]} == after
    assert before != after and len(found) == len(before | after)
    # The same feed again changes nothing.
    merged = jobs.ledger_upsert(spark, odd_dir)
    again = feed_run.feed_run(spark, merged, ledger.read_feed(spark, f"{odd_dir}/transfer_feed.parquet"), str(tmp_path / "again"))
    assert not again.isEmpty() and again.filter("n_before <> n_after").isEmpty()


def test_alert_copies_of_repeated_and_null_rows(spark):
    one, other = ("u", "R", "LOW", "d", None), ("u", "R", "LOW", "e", "x")
    table = lambda rows: spark.createDataFrame(rows, schema.ALERTS)
    found = alert_copies(table([one, one]), table([one, other])).collect()
    assert {tuple(r) for r in found} == {(*one, 2, 1), (*other, 0, 1)}


def test_totals_from_above_span_ranges(spark):
    rows = [("abc"[i % 3] if i % 7 else "a", i, i % 5) for i in range(2000)]
    table = spark.createDataFrame(rows, "g string, v int, n long").repartition(5)
    found = {(r["g"], r["v"]): r["n"] for r in totals_from_above(table, "g", "v", ["n"]).collect()}
    total = Counter()
    for g, v, n in reversed(rows):
        total[g] += n
        assert found.pop((g, v)) == total[g]
    assert not found
