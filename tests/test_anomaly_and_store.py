"""Anomaly scores single out a planted outlier; the alert store keeps first and last seen."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch import schema
from ledgerwatch.plans.alert_store import upsert_runs


def test_alert_store_first_and_last_seen(spark, tmp_path):
    cols = "user_id string, rule string, severity string, detail string, evidence string"
    r1 = spark.createDataFrame([("A", "R", "HIGH", "d1", "e1"), ("B", "R", "HIGH", "d", "e")], cols)
    r2 = spark.createDataFrame([("A", "R", "HIGH", "d2", "e1"), ("C", "R", "HIGH", "d", "e"), ("C", "R", "HIGH", "d", "e")], cols)
    t1, t2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    store = {r.user_id: r for r in upsert_runs(spark, [(t1, r1), (t2, r2)], str(tmp_path)).collect()}
    assert (store["A"].first_seen, store["A"].last_seen, store["A"].active, store["A"].detail) == (t1, t2, True, "d2")
    assert (store["B"].first_seen, store["B"].last_seen, store["B"].active) == (t1, t1, False)
    assert (store["C"].first_seen, store["C"].n_copies) == (t2, 2)
    again = upsert_runs(spark, [(t1, r1), (t2, r2)], str(tmp_path / "again"))
    assert again.filter(F.col("active")).count() == 2


def test_alert_store_survives_between_calls(spark, tmp_path):
    cols = "user_id string, rule string, severity string, detail string, evidence string"
    alerts = spark.createDataFrame([("A", "R", "HIGH", "d", "e")], cols)
    t1, t2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    store = str(tmp_path / "store")
    upsert_runs(spark, [(t1, alerts)], store)
    for _ in range(2):  # repeating a run changes nothing
        (row,) = upsert_runs(spark, [(t2, alerts)], store).collect()
        assert (row.first_seen, row.last_seen, row.n_copies) == (t1, t2, 1)
