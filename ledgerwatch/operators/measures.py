"""Threshold-free measures behind the rules.

Each function takes the typed ledger (replays allowed), filters and prunes it
first, collapses replays of what is left, and aggregates with map-side partial
aggregation, so a heavy user or address never lands on a single task.
Null users are ignored throughout; ``direction`` is compared exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.timekeys import calendar_day, epoch_micros, hours_micros
from ledgerwatch.operators.intervals import interval_sums
from ledgerwatch.schema import MONEY_SUM
from ledgerwatch.sources.ledger import collapse_replays, is_collapsed

WITHDRAWAL = "withdrawal"
DEPOSIT = "deposit"

# Days of a user that are summed up together: longer blocks send fewer rows to two
# of them, shorter ones spread an account holding much of the ledger further.
BLOCK_DAYS = 3

# Most marks of shared addresses that are sent to every task: more of them let fewer other addresses pass.
ADDRESS_MARKS = 1 << 22


def _block(time: Column) -> Column:
    return F.floor(F.unix_date(calendar_day(time)) / BLOCK_DAYS).cast("int")


def _money_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def user_rows(
    transfers: DataFrame, condition: Column, columns: list[str], collapse: bool = True
) -> DataFrame:
    """Transfers of non-null users matching ``condition``, distinct unless
    ``collapse`` is off (the caller then removes copies itself)."""
    cols = ["tx_id", "user_id"] + [c for c in columns if c not in ("tx_id", "user_id")]
    rows = transfers.filter(F.col("user_id").isNotNull() & condition).select(*cols)
    return collapse_replays(rows) if collapse else rows


def amount_at_least(threshold: Decimal | Column) -> Column:
    return F.col("amount_usd") >= threshold


def amount_in_band(lo: Decimal | Column, hi: Decimal | Column) -> Column:
    return (F.col("amount_usd") >= lo) & (F.col("amount_usd") < hi)


def is_withdrawal() -> Column:
    return F.col("direction") == WITHDRAWAL


def is_deposit() -> Column:
    return F.col("direction") == DEPOSIT


# ---------------------------------------------------------------- rapid fire

def daily_withdrawals(transfers: DataFrame) -> DataFrame:
    """Withdrawals (non-null time, any amount) per user and calendar day.

    Columns: user_id, day, n_withdrawals, withdrawn_usd.
    """
    rows = user_rows(
        transfers,
        is_withdrawal() & F.col("timestamp").isNotNull(),
        ["amount_usd", "timestamp"],
    )
    return rows.groupBy("user_id", calendar_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_withdrawals"),
        _money_sum("amount_usd").alias("withdrawn_usd"),
    )


def busiest_days(daily: DataFrame) -> DataFrame:
    """Per user: the largest daily withdrawal count and the earliest day reaching it."""
    return daily.groupBy("user_id").agg(
        F.max("n_withdrawals").alias("peak"),
        F.min_by("day", F.struct((-F.col("n_withdrawals")).alias("n"), F.col("day"))).alias(
            "busiest_day"
        ),
    )


# ---------------------------------------------------------------- velocity

def used_withdrawals(transfers: DataFrame, collapse: bool = True) -> DataFrame:
    """Withdrawals with non-null user, time and amount, with a micro key ``t``;
    distinct unless ``collapse`` is off."""
    return user_rows(
        transfers,
        is_withdrawal() & F.col("timestamp").isNotNull() & F.col("amount_usd").isNotNull(),
        ["amount_usd", "timestamp"],
        collapse,
    ).withColumn("t", epoch_micros(F.col("timestamp")))


def trailing_outflow(transfers: DataFrame, window_hours: int = 24) -> DataFrame:
    """Every used withdrawal with its user's outflow in ``(t - window, t]``.

    Columns: tx_id, user_id, timestamp, t, amount_usd, window_usd, window_count.
    Withdrawals at exactly ``t`` all count, so equal-time rows share a value.
    """
    # Copies are removed inside the (user, day) shuffle of the sums.
    w = used_withdrawals(transfers, collapse=False).withColumn("one", F.lit(1).cast("long"))
    return interval_sums(
        w,
        None,
        key="user_id",
        time="t",
        values={"window_usd": "amount_usd", "window_count": "one"},
        query_id="tx_id",
        lower=-hours_micros(window_hours),
        upper=F.lit(0).cast("long"),
        payload=["user_id", "timestamp", "t", "amount_usd"],
        collapse=True,
    )


def peak_outflow(transfers: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per user: peak trailing outflow, the earliest time reaching it, total and count.

    Columns: user_id, peak_usd, peak_at, total_usd, n_withdrawals.
    """
    series = trailing_outflow(transfers, window_hours)
    return series.groupBy("user_id").agg(
        F.max("window_usd").cast(MONEY_SUM).alias("peak_usd"),
        F.min_by("timestamp", F.struct((-F.col("window_usd")).alias("w"), F.col("t"))).alias(
            "peak_at"
        ),
        _money_sum("amount_usd").alias("total_usd"),
        F.count(F.lit(1)).alias("n_withdrawals"),
    )


# ---------------------------------------------------------------- addresses

def paid_addresses(transfers: DataFrame) -> DataFrame:
    """The (to_address, user_id) pair of every withdrawal with an address; pairs repeat."""
    return transfers.filter(
        F.col("user_id").isNotNull() & is_withdrawal() & F.col("to_address").isNotNull()
    ).select("to_address", "user_id")


def address_edges(transfers: DataFrame) -> DataFrame:
    """Distinct (to_address, user_id) pairs of withdrawals with an address.

    Replays cannot change the set, so no collapse is needed.
    """
    return paid_addresses(transfers).distinct()


def address_user_counts(transfers: DataFrame) -> DataFrame:
    """Per destination address: distinct users, withdrawals, money received, first/last time."""
    rows = user_rows(
        transfers,
        is_withdrawal() & F.col("to_address").isNotNull(),
        ["to_address", "amount_usd", "timestamp"],
    )
    return rows.groupBy("to_address").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_withdrawals"),
        _money_sum("amount_usd").alias("received_usd"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def address_users(edges: DataFrame) -> DataFrame:
    """Distinct users per address from the edge set."""
    return edges.groupBy("to_address").agg(F.count(F.lit(1)).alias("n_users"))


def address_hash(address: str = "to_address") -> Column:
    """A short hash of an address; a few addresses share one."""
    return F.hash(address)


def shared_address_edges(pairs: DataFrame, min_users: int | Column, hashes: DataFrame | None = None) -> DataFrame:
    """The distinct edges of addresses with at least ``min_users`` users, with ``n_users``.

    ``pairs`` are (to_address, user_id), which may repeat.  Nearly all addresses
    have one user, and addresses are long, so users are first counted by a short
    hash of the address.  The hashes found go to every task, folded into a bounded number
    of marks, and pairs without a mark are left out where they are read.  Equal hashes
    and marks can only let too many pairs pass; those are then counted by the address itself.
    With ``hashes``, one column ``_hash``, only addresses with an ``address_hash`` among them are returned.
    """

    def wanted(rows: DataFrame) -> DataFrame:
        return rows if hashes is None else rows.join(hashes, "_hash", "left_semi")

    short = address_hash().alias("_hash")
    by_hash = wanted(pairs.select(short, "user_id")).distinct().groupBy("_hash")
    frequent = by_hash.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_users)
    mark = F.pmod("_hash", F.lit(ADDRESS_MARKS)).alias("_mark")
    marks = F.broadcast(frequent.select(mark).distinct())
    marked = pairs.select("to_address", "user_id", short).select("*", mark).join(marks, "_mark", "left_semi")
    left = wanted(marked).select("to_address", "user_id").distinct()
    return left.join(address_users(left).filter(F.col("n_users") >= min_users), "to_address")


def address_first_seen(transfers: DataFrame) -> DataFrame:
    """Per address and paying user the first day, and the address's users up to that day.

    Columns: to_address, user_id, first_day, n_users.  Users without a dated
    withdrawal come last.  Users are counted per address and day first, so the
    running count sorts one row per day, however many users an address has.
    """
    first = (
        transfers.filter(
            F.col("user_id").isNotNull() & is_withdrawal() & F.col("to_address").isNotNull()
        )
        .groupBy("to_address", "user_id")
        .agg(F.min(calendar_day(F.col("timestamp"))).alias("first_day"))
    )
    upto = Window.partitionBy("address").orderBy(F.col("day").asc_nulls_last())
    counts = first.groupBy(F.col("to_address").alias("address"), F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = counts.withColumn("n_users", F.sum("n").over(upto.rowsBetween(Window.unboundedPreceding, 0)))
    same = (F.col("to_address") == F.col("address")) & F.col("first_day").eqNullSafe(F.col("day"))
    return first.join(counts, same).select("to_address", "user_id", "first_day", "n_users")


def fund_flow_edges(transfers: DataFrame) -> DataFrame:
    """One edge per (user, destination address) with its flow statistics."""
    rows = user_rows(
        transfers,
        is_withdrawal() & F.col("to_address").isNotNull(),
        ["to_address", "amount_usd", "timestamp", "asset"],
    )
    return rows.groupBy("user_id", "to_address").agg(
        F.count(F.lit(1)).alias("n_withdrawals"),
        _money_sum("amount_usd").alias("sent_usd"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count_distinct("asset").alias("n_assets"),
    )


# ---------------------------------------------------------------- pass-through

def deposit_outflow(
    transfers: DataFrame,
    min_deposit: Decimal | Column,
    window_hours: int | Column = 24,
) -> DataFrame:
    """Deposits of at least ``min_deposit`` (non-null time) with the same user's
    withdrawal total in ``(t0, t0 + window]``.

    Columns: tx_id, user_id, deposit_at, amount_usd, sent_usd.
    """
    # Copies of deposits and withdrawals are removed inside the (user, day)
    # shuffle of the sums.
    deposits = user_rows(
        transfers,
        is_deposit() & F.col("timestamp").isNotNull() & amount_at_least(min_deposit),
        ["amount_usd", "timestamp"],
        collapse=False,
    ).withColumn("t", epoch_micros(F.col("timestamp")))
    withdrawals = used_withdrawals(transfers, collapse=False).select("tx_id", "user_id", "t", "amount_usd")
    sums = interval_sums(
        withdrawals,
        deposits,
        key="user_id",
        time="t",
        values={"sent_usd": "amount_usd"},
        query_id="tx_id",
        lower=F.lit(0).cast("long"),
        upper=hours_micros(window_hours),
        payload=["user_id", "timestamp", "amount_usd"],
        collapse=True,
        data_id="tx_id",
    )
    return sums.select(
        "tx_id",
        "user_id",
        F.col("timestamp").alias("deposit_at"),
        "amount_usd",
        F.col("sent_usd").cast(MONEY_SUM).alias("sent_usd"),
    )


def outflows(
    transfers: DataFrame,
    min_deposit: Decimal | Column | None,
    before_hours: int = 24,
    after_hours: int = 24,
) -> DataFrame:
    """Every dated withdrawal with its user's outflow in ``(t - before, t]``, and every dated
    deposit of at least ``min_deposit`` (none without it) with the outflow in ``(t, t + after]``.

    Columns: user_id, block, tx_id, timestamp, is_deposit, amount_usd, window_usd.
    One shuffle by user and block of days serves all of it: what left after a
    deposit is the trailing outflow at the end of its window, so the deposit goes to
    the block of that time, and only withdrawals that still count in the next
    block are sent there too.  Rows of a user and block lie in one partition.
    """
    time, amount = F.col("timestamp"), F.col("amount_usd")
    before, after = (F.make_dt_interval(hours=F.lit(h)) for h in (before_hours, after_hours))
    longest = F.make_dt_interval(hours=F.lit(max(before_hours, after_hours)))
    deposit = F.col("is_deposit")
    wanted = is_withdrawal()
    if min_deposit is not None:
        wanted = wanted | (is_deposit() & amount_at_least(min_deposit))
    rows = user_rows(
        transfers.withColumn("is_deposit", is_deposit()),
        time.isNotNull() & wanted,
        ["is_deposit", "amount_usd", "timestamp"],
        collapse=False,
    )
    touched = (
        F.when(deposit, F.array(_block(time + after)))
        .when(amount.isNull(), F.array(_block(time)))
        .otherwise(F.sequence(_block(time), _block(time + longest)))
    )
    placed = rows.select("*", F.explode(touched).alias("block")).repartition("user_id", "block")
    if not is_collapsed(transfers):
        placed = placed.distinct()

    # A withdrawal is added when it happens and taken back when it leaves a window.
    start = F.date_from_unix_date(F.col("block") * BLOCK_DAYS).cast("timestamp_ntz")
    nothing = F.lit(0).cast("decimal(18,2)")
    value = F.coalesce(amount, nothing)

    def step(at: Column, counts: Column, to_before: Column, to_after: Column) -> Column:
        return F.struct(
            F.greatest(at, start).alias("at"), counts.alias("counts"), to_before.alias("before"), to_after.alias("after")
        )

    enters = step(time, F.col("block") == _block(time), value, value)
    if before_hours == after_hours:
        leaves = [step(time + before, F.lit(False), -value, -value)]
    else:
        leaves = [
            step(time + before, F.lit(False), -value, nothing),
            step(time + after, F.lit(False), nothing, -value),
        ]
    steps = F.when(deposit, F.array(step(time + after, F.lit(True), nothing, nothing))).otherwise(
        F.array(enters, *leaves)
    )
    so_far = Window.partitionBy("user_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", F.inline(steps)).select(
        "*", F.sum("before").over(so_far).alias("_before"), F.sum("after").over(so_far).alias("_after")
    )
    return summed.filter("counts").select(
        "user_id",
        "block",
        "tx_id",
        "timestamp",
        "is_deposit",
        "amount_usd",
        F.when(deposit, F.col("_after")).otherwise(F.col("_before")).cast(MONEY_SUM).alias("window_usd"),
    )


def daily_outflows(
    transfers: DataFrame,
    min_deposit: Decimal | Column | None = None,
    ratio_lo: Decimal | Column | None = None,
    ratio_hi: Decimal | Column | None = None,
    before_hours: int = 24,
    after_hours: int = 24,
) -> DataFrame:
    """``outflows`` summed up by user and day, without another shuffle.

    Columns: user_id, day, n_withdrawals, peak_usd, outflow_usd and ``closest``, the deposit
    whose outflow is closest to it, of those within the ratios if given.  A day
    can have two rows, as its last deposits are measured with the days after it.
    """
    rows = outflows(transfers, min_deposit, before_hours, after_hours)
    amount, sent, deposit = F.col("amount_usd"), F.col("window_usd"), F.col("is_deposit")
    fits = deposit if ratio_lo is None else deposit & within_ratio(sent, amount, ratio_lo, ratio_hi)
    candidate = F.struct(
        ratio_distance(sent, amount).cast("decimal(38,18)").alias("distance"),
        F.col("timestamp").alias("deposit_at"),
        "tx_id",
        "amount_usd",
        sent.alias("sent_usd"),
    )
    return rows.groupBy("user_id", "block", calendar_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.when(~deposit, 1)).alias("n_withdrawals"),
        F.max(F.when(~deposit & amount.isNotNull(), sent)).alias("peak_usd"),
        F.sum(F.when(~deposit, amount)).cast(MONEY_SUM).alias("outflow_usd"),
        F.min(F.when(fits, candidate)).alias("closest"),
    ).drop("block")


def add_up_outflows(days: DataFrame) -> DataFrame:
    """``daily_outflows`` per user: ``busiest`` (n, before: the earliest day with most withdrawals,
    as days before 1970), peak_usd, outflow_usd and closest."""
    return days.groupBy("user_id").agg(
        F.max(busiest_day()).alias("busiest"),
        F.max("peak_usd").alias("peak_usd"),
        F.sum("outflow_usd").cast(MONEY_SUM).alias("outflow_usd"),
        F.min("closest").alias("closest"),
    )


def busiest_day() -> Column:
    """A day's withdrawals so that the largest value is the earliest day with most of them."""
    day = F.struct(F.col("n_withdrawals").alias("n"), (-F.unix_date("day")).alias("before"))
    return F.when(F.col("n_withdrawals") > 0, day)


def within_ratio(sent: Column, amount: Column, lo: Decimal | Column, hi: Decimal | Column) -> Column:
    """Exact decimal test ``lo * amount <= sent <= hi * amount``."""
    return (sent >= amount * lo) & (sent <= amount * hi)


def ratio_distance(sent: Column, amount: Column) -> Column:
    """``|sent / amount - 1|`` in decimal arithmetic with 18 fractional digits."""
    return F.abs(sent.cast("decimal(20,2)") - amount) / amount


def pass_through_candidates(
    transfers: DataFrame,
    min_deposit: Decimal = Decimal("50000.00"),
    window_hours: int = 24,
    ratio_lo: Decimal = Decimal("0.8"),
    ratio_hi: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Every deposit whose following outflow lies in the ratio band.

    Columns: tx_id, user_id, deposit_at, amount_usd, sent_usd, ratio (double).
    """
    out = deposit_outflow(transfers, min_deposit, window_hours)
    return out.filter(
        within_ratio(F.col("sent_usd"), F.col("amount_usd"), ratio_lo, ratio_hi)
    ).withColumn("ratio", (F.col("sent_usd").cast("double") / F.col("amount_usd").cast("double")))
