"""Approximate queries stay within their stated error bounds."""

from ledgerwatch import jobs
from tests.helpers import duck_rows


def test_approx_kpis_within_two_percent(spark, odd_dir):
    est = jobs.approx_kpis(spark, odd_dir).collect()[0]
    exact = duck_rows(
        odd_dir,
        "SELECT count(DISTINCT tx_id), count(DISTINCT user_id), "
        "count(DISTINCT to_address) FILTER (WHERE direction = 'withdrawal') FROM transfers",
    )[0]
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.02 * x


def _address_users(data_dir):
    return dict(
        duck_rows(
            data_dir,
            "SELECT to_address, count(DISTINCT user_id) FROM transfers WHERE user_id IS NOT NULL "
            "AND direction = 'withdrawal' AND to_address IS NOT NULL GROUP BY to_address",
        )
    )


def test_address_user_estimates_within_bounds(spark, odd_dir):
    exact = _address_users(odd_dir)
    est = {r[0]: r[1] for r in jobs.approx_address_user_counts(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[a] - n) <= max(1, 0.05 * n) for a, n in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[a] - n) <= 0.15 * n + 2 for a, n in exact.items())


def test_approx_shared_addresses_keeps_exact_user_sets(spark, odd_dir):
    exact = _address_users(odd_dir)
    rows = jobs.approx_shared_addresses(spark, odd_dir).collect()
    got = {(r.user_id, r.to_address) for r in rows}
    addresses = {a for _, a in got}
    assert all(n >= 5 for a, n in exact.items() if a in addresses)
    assert {a for a, n in exact.items() if n >= 6} <= addresses
    pairs = set(
        duck_rows(
            odd_dir,
            "SELECT DISTINCT user_id, to_address FROM transfers WHERE user_id IS NOT NULL "
            "AND direction = 'withdrawal' AND to_address IS NOT NULL",
        )
    )
    assert got == {p for p in pairs if p[1] in addresses}


def test_lag_quantiles_rank_within_one_percent(spark, odd_dir):
    lags = [
        r[0]
        for r in duck_rows(
            odd_dir,
            "SELECT (epoch_us(ingested_at) - epoch_us(\"timestamp\")) / 1e6 FROM "
            "(SELECT DISTINCT * FROM transfers) WHERE \"timestamp\" IS NOT NULL",
        )
    ]
    lags.sort()
    n = len(lags)
    row = jobs.ingest_lag_quantiles(spark, odd_dir).collect()[0]
    assert row.n_transfers == n
    assert row.max_seconds == lags[-1]
    for q, v in ((0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)):
        lo = sum(x < v for x in lags)
        hi = sum(x <= v for x in lags)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
