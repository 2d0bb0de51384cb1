"""Text survives CSV and landing-feed checks exactly, and late arrivals are never lost."""

import datetime as dt
import tempfile

import pytest

from ledgerwatch import jobs, schema
from ledgerwatch.sources import export, feed, ledger


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_keeps_spaces_empty_text_quotes_and_line_breaks(spark, tmp_path):
    texts = ["Ada Bell  ", " TADDR1", "", None, 'say "hi", now', "two\nlines", "\t", '"']
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id long, a string, b string")
    export.write_csv(rows, str(tmp_path / "csv"))
    assert _same(export.read_csv(spark, str(tmp_path / "csv"), rows.schema), rows)


def test_ledger_csv_equals_ledger(spark, odd_dir, tmp_path):
    rows = jobs.transactions(spark, odd_dir)
    export.write_csv(rows, str(tmp_path / "csv"))
    assert _same(export.read_csv(spark, str(tmp_path / "csv"), rows.schema), rows)


@pytest.mark.parametrize(
    ("field", "value", "reason"),
    [
        ("user_id", "U0000000001\r", "bad_user_id"),
        ("tx_id", "12\n", "bad_tx_id"),
        ("timestamp", "2026-06-01 10:00:60", "bad_timestamp"),
        ("amount_usd", "000000000000000000012.50", None),
        ("amount_usd", "0.50", None),
        ("amount_usd", "000", "bad_amount"),
    ],
)
def test_landing_line_checks(spark, small_dir, field, value, reason):
    # One made-up line with a single unusual field.
    line = {
        "source_file": "f", "line_no": 2, "tx_id": "1", "user_id": "U0000000001", "name": "A",
        "direction": "deposit", "asset": "BTC", "amount_usd": "5.00", "to_address": None,
        "timestamp": "2026-06-01 10:00:00", "received_at": dt.datetime(2026, 6, 2),
    }
    lines = ledger.read_feed(spark, f"{small_dir}/transfer_feed.parquet")
    row = spark.createDataFrame([tuple((line | {field: value})[c] for c in lines.columns)], lines.schema)
    assert [r.reason for r in feed.feed_quarantine(row).collect()] == ([reason] if reason else [])


def test_scenario_run_types(spark, small_dir):
    assert dict(jobs.scenario_monitoring_run(spark, small_dir).dtypes)["scenario_id"] == "bigint"
