"""How many steps of shared destination addresses part users from confirmed accounts.

A breadth-first search from all confirmed users at once, alternating between
users and addresses.  Neighbours differ by at most one step, so a round only
has to know the users and addresses of the round before it to tell new ones:
nothing that grows with the number of rounds is joined, and every address is
expanded once.  Each round is written to the shared work folder.  When half of
the edges lie behind the search, they are left out of the table it reads, so
the many short rounds of a long chain read less and less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import measures as m
from ledgerwatch.operators.profiles import latest_outcomes
from ledgerwatch.session import stored, work_dir


def steps_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``(user_id, hops, source_user_id, via_address)`` of the users within reach of ``sources``.

    ``edges`` holds distinct ``(to_address, user_id)``, ``sources`` distinct ``user_id``;
    sources without an edge are left out.  Two users are one step apart if they
    share an address.  ``source_user_id`` is the smallest source that is
    ``hops`` steps away, and ``via_address`` the smallest address shared with a
    user one step closer.
    """
    spark = edges.sparkSession
    edges = stored(edges.select("to_address", "user_id"), "exposure")
    n_edges, behind = edges.count(), 0
    root = work_dir(spark, "exposure")
    users, addresses = f"{root}/users", f"{root}/addresses"
    user_schema = "user_id string, source_user_id string, via_address string"
    address_schema = "to_address string, source_user_id string"

    def written(rows: DataFrame, folder: str, schema: str, hops: int) -> DataFrame:
        path = f"{folder}/hops={hops}"
        rows.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    first = edges.join(sources.select("user_id"), "user_id", "left_semi").select("user_id").distinct()
    none = F.lit(None).cast("string")
    first = first.select("user_id", F.col("user_id").alias("source_user_id"), none.alias("via_address"))
    reached = written(first, users, user_schema, 0)
    last = spark.createDataFrame([], address_schema)
    hops = 0
    while not reached.isEmpty():
        found = (
            edges.join(reached.select("user_id", "source_user_id"), "user_id")
            .groupBy("to_address")
            .agg(F.min("source_user_id").alias("source_user_id"))
            .join(last, "to_address", "left_anti")
        )
        last = written(found, addresses, address_schema, hops)
        open_edges = stored(edges.join(last, "to_address"), "exposure")
        behind += open_edges.count()
        hops += 1
        following = (
            open_edges.join(reached, "user_id", "left_anti")
            .groupBy("user_id")
            .agg(F.min("source_user_id").alias("source_user_id"), F.min("to_address").alias("via_address"))
        )
        reached = written(following, users, user_schema, hops)
        if 2 * behind > n_edges:
            passed = spark.read.schema(address_schema).parquet(addresses)
            edges = stored(edges.join(passed, "to_address", "left_anti"), "exposure")
            n_edges, behind = edges.count(), 0
    return spark.read.schema(f"{user_schema}, hops int").parquet(users).select(
        "user_id", "hops", "source_user_id", "via_address"
    )


def confirmed_exposure(transfers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Steps from each user to the closest account whose latest concluded review confirmed suspicion."""
    confirmed = latest_outcomes(reviews).filter("label = 1").select("user_id")
    return steps_from(m.address_edges(transfers), confirmed)
