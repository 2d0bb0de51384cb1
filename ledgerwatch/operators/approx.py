"""Bounded-error estimates for very large ledgers.

HyperLogLog sketches are merged map-side, so a heavily paid address or the
whole ledger never needs its distinct set in one place.  Sketches per address
start small and grow with their users, as most addresses have very few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import measures as m
from ledgerwatch.sources.ledger import collapse_replays


def _paying_rows(transfers: DataFrame) -> DataFrame:
    return transfers.filter(
        F.col("user_id").isNotNull() & m.is_withdrawal() & F.col("to_address").isNotNull()
    )


def approx_address_user_counts(transfers: DataFrame, lg_size: int = 13) -> DataFrame:
    """Estimated distinct paying users per address (replays cannot change a sketch).

    Sketches have up to 2 ** ``lg_size`` registers; 13 gives an error of about 1%.
    """
    return _paying_rows(transfers).groupBy("to_address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_size))).alias("n_users_est")
    )


def approx_shared_addresses(
    transfers: DataFrame, min_users: int = 5, lg_size: int = 13
) -> DataFrame:
    """Users of addresses whose estimated distinct-user count reaches ``min_users``.

    The user set of each included address is exact: the estimate only picks
    the addresses, and the distinct (address, user) edges are joined back.
    """
    est = approx_address_user_counts(transfers, lg_size).filter(F.col("n_users_est") >= min_users)
    edges = _paying_rows(transfers).select("to_address", "user_id").distinct()
    return edges.join(est, "to_address").select("user_id", "to_address", "n_users_est")


def approx_kpis(transfers: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct transfers, users and withdrawal addresses, in one pass."""
    addr = F.when(m.is_withdrawal(), F.col("to_address"))
    return transfers.agg(
        F.approx_count_distinct("tx_id", rsd).cast("long").alias("n_transactions_est"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users_est"),
        F.approx_count_distinct(addr, rsd).cast("long").alias("n_addresses_est"),
    )


def top_addresses(transfers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses receiving the most withdrawals.

    Counting per address is a partial aggregate whose shuffle carries one row
    per address and map task, and the top-k is taken without a global sort,
    so the counts are exact at no extra cost over a sketch.
    """
    rows = collapse_replays(
        transfers.filter(m.is_withdrawal() & F.col("to_address").isNotNull()).select(
            "tx_id", "to_address"
        )
    )
    counts = rows.groupBy("to_address").agg(F.count(F.lit(1)).alias("n_withdrawals_est"))
    return counts.orderBy(F.desc("n_withdrawals_est"), F.asc("to_address")).limit(k)
