"""Seeded synthetic ledgers of any size, generated in parallel.

Users are drawn from three profiles (retail 82%, active 12%, high-risk 6%)
that set how many transfers they make and how large; high-risk users also
park amounts just below the reporting threshold, make very large transfers
and send half of their withdrawals to a small pool of shared addresses.
Every random draw is a hash of (seed, user, transfer index, field), so the
rows do not depend on partitioning and the same seed always gives the same
ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schema import MONEY, TRANSFER_COLUMNS

START = dt.datetime(2026, 6, 1)
ASSETS = ["USDT", "USDC", "BTC", "ETH", "TRX"]
# Address characters: A-Z without I and O, then 1-9.
ADDRESS_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ123456789"
ADDRESS_LENGTH = 33
SHARED_POOL_SIZE = 3
# Invented holder names.
FIRST_NAMES = [
    "Ada", "Bram", "Cleo", "Dara", "Emil", "Faye", "Gus", "Hana", "Ivo", "Juno", "Kai", "Lena",
    "Milo", "Nora", "Otto", "Pia", "Quin", "Rosa", "Sami", "Tess", "Udo", "Vera", "Wim", "Yara",
]
LAST_NAMES = [
    "Arden", "Bell", "Crane", "Dale", "Ekker", "Frost", "Grove", "Hale",
    "Irwin", "Joss", "Kerr", "Lund", "Marsh", "Nye", "Orr", "Pike",
]
_SCALE = float(2**53)


def _uniform(seed: int, *parts: Column | str | int) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed and the given parts."""
    cols = [F.lit(seed)] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.pmod(F.xxhash64(*cols), F.lit(2**53)).cast("double") / _SCALE


def _between(u: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + u * F.lit(hi - lo)


def _integer(u: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def _address(seed: int, *parts: Column | str | int) -> Column:
    chars = F.transform(
        F.sequence(F.lit(1), F.lit(ADDRESS_LENGTH)),
        lambda i: F.substring(
            F.lit(ADDRESS_ALPHABET),
            (F.floor(_uniform(seed, *parts, i) * len(ADDRESS_ALPHABET)) + 1).cast("int"),
            1,
        ),
    )
    return F.concat(F.lit("T"), F.array_join(chars, ""))


def synthetic_transfers(
    spark: SparkSession, n_users: int = 120, days: int = 14, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """A ledger of ``n_users`` users over ``days`` days from 2026-06-01."""
    users = spark.range(1, n_users + 1, numPartitions=partitions).withColumnRenamed("id", "uid")
    p = _uniform(seed, F.col("uid"), "profile")
    users = users.withColumn(
        "profile", F.when(p < 0.82, "retail").when(p < 0.94, "active").otherwise("high_risk")
    )
    n_u = _uniform(seed, F.col("uid"), "n_tx")
    users = users.withColumn(
        "n_tx",
        F.when(F.col("profile") == "retail", _integer(n_u, 1, 7))
        .when(F.col("profile") == "active", _integer(n_u, 8, 24))
        .otherwise(_integer(n_u, 20, 44)),
    ).withColumn(
        "name",
        F.concat_ws(
            " ",
            F.element_at(F.array(*[F.lit(x) for x in FIRST_NAMES]), _integer(_uniform(seed, F.col("uid"), "first"), 1, len(FIRST_NAMES))),
            F.element_at(F.array(*[F.lit(x) for x in LAST_NAMES]), _integer(_uniform(seed, F.col("uid"), "last"), 1, len(LAST_NAMES))),
        ),
    )
    tx = users.select("*", F.explode(F.sequence(F.lit(0), F.col("n_tx") - 1)).alias("i"))
    u = lambda field: _uniform(seed, F.col("uid"), F.col("i"), field)
    kind = u("kind")
    amount = (
        F.when(F.col("profile") == "retail", _between(u("amount"), 20, 8_000))
        .when(F.col("profile") == "active", _between(u("amount"), 1_000, 250_000))
        .when(kind < 0.3, _between(u("amount"), 90_000, 99_999))
        .when(kind < 0.7, _between(u("amount"), 100_000, 4_000_000))
        .otherwise(_between(u("amount"), 500, 50_000))
    )
    withdrawal = u("direction") < 0.7
    pooled = (F.col("profile") == "high_risk") & (u("pool") < 0.5)
    pool_slot = F.floor(u("slot") * SHARED_POOL_SIZE).cast("int")
    address = (
        F.when(~withdrawal, F.lit(None).cast("string"))
        .when(pooled, _address(seed, "pool", pool_slot))
        .otherwise(_address(seed, F.col("uid"), F.col("i"), "address"))
    )
    seconds = F.floor(u("time") * (days * 86_400)).cast("int")
    ts = F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return tx.select(
        (F.col("uid") * 64 + F.col("i")).alias("tx_id"),
        F.format_string("U%04d", F.col("uid")).alias("user_id"),
        "name",
        F.when(withdrawal, "withdrawal").otherwise("deposit").alias("direction"),
        F.element_at(F.array(*[F.lit(a) for a in ASSETS]), _integer(u("asset"), 1, len(ASSETS))).alias("asset"),
        F.bround(amount, 2).cast(MONEY).alias("amount_usd"),
        address.alias("to_address"),
        ts.alias("timestamp"),
        ts.alias("ingested_at"),
    ).select(*TRANSFER_COLUMNS)
