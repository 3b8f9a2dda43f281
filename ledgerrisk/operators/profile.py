"""Silver to gold: trailing-window account profiles, snapshots and dormant accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.config import materialize, small_tasks
from ledgerrisk.schemas import GOLD_COLUMNS


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def window_bounds(as_of, days: int = 30) -> tuple[dt.datetime, dt.datetime]:
    """[as_of - days at 00:00 UTC, as_of + 1 day at 00:00 UTC): ``days + 1`` calendar dates."""
    d = as_date(as_of)
    start = dt.datetime.combine(d - dt.timedelta(days=days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return start, end


def trailing_window(df: DataFrame, as_of, days: int = 30, time_col: str = "event_time") -> DataFrame:
    """Rows whose event time falls in the trailing window ending on ``as_of``.

    The bound on ``event_date`` is implied by the time bound; stating it lets
    a silver layer partitioned by ``event_date`` prune whole partitions.
    """
    start, end = window_bounds(as_of, days)
    cond = (F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end))
    if "event_date" in df.columns:
        cond = cond & F.col("event_date").between(F.lit(start.date()), F.lit(as_date(as_of)))
    return df.where(cond)


def positive_amounts(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep purchases: refunds and zeros are ignored, not netted."""
    return df.where(F.col(amount) > 0)


# Aggregate expressions of the gold profile; the suffix follows the window length.
def total_spend(amount: str = "amount") -> Column:
    return F.sum(amount)


def txn_count() -> Column:
    return F.count(F.lit(1))


def spend_volatility(amount: str = "amount") -> Column:
    return F.stddev_samp(F.col(amount).cast("double"))


def merchant_diversity(merchant: str = "merchant_id") -> Column:
    return F.count_distinct(merchant)


def recency_days(last_time: Column, as_of: Column) -> Column:
    return F.datediff(as_of, F.to_date(last_time))


def low_activity_flag(count: Column, max_txns: int = 2) -> Column:
    return F.when(count <= max_txns, F.lit(1)).otherwise(F.lit(0))


def _amount_band(amount: Column) -> Column:
    """Number of an amount's band; a band is about 9 % wide, and higher amounts never have a lower number."""
    return F.floor(F.log2(amount) * 8)


def high_value_counts(rows: DataFrame, stats: DataFrame, keys: list[str], multiple: int = 2) -> DataFrame:
    """Per key, the number of rows with an amount of at least ``multiple`` times the key's mean, as ``_high``.

    ``stats`` holds each key's sum and number of amounts, ``_spend`` and
    ``_n``.  Amounts are counted by band.  Bands above the one that holds the
    threshold count as a whole, and only that band's distinct amounts are
    compared one by one, exactly in decimals.  The join moves amounts by key
    and band, so those of a hot account lie in many tasks.
    """
    band = _amount_band(F.col("amount").cast("double")).alias("_band")
    amounts = rows.groupBy(*keys, band, "amount").agg(F.count(F.lit(1)).alias("_rows"))
    # The threshold as a double may be off in its last digits; both bands that it could lie in are compared exactly.
    threshold = F.col("_spend").cast("double") * multiple / F.col("_n")
    limits = stats.select(*keys, "_spend", "_n", _amount_band(threshold * (1 - 1e-9)).alias("_from"), _amount_band(threshold * (1 + 1e-9)).alias("_to"))
    above = amounts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_rows")).join(limits, keys).where("_band > _to")
    hit = F.col("amount") * F.col("_n").cast("decimal(20,0)") >= F.col("_spend") * F.lit(multiple)
    near = limits.select(*keys, "_spend", "_n", F.explode(F.sequence("_from", "_to")).alias("_band"))
    inside = amounts.join(near, [*keys, "_band"]).where(hit)
    return above.select(*keys, "_rows").union(inside.select(*keys, "_rows")).groupBy(*keys).agg(F.sum("_rows").alias("_high"))


def _profile_columns(as_of: Column, max_txns: int = 2) -> list[Column]:
    """The gold columns from an account's totals: _spend, _n, _last and _high, which is NULL for no high-value row."""
    spend, n = F.col("_spend").cast("double"), F.col("_n")
    return [
        spend.alias("spend_30d"),
        n.alias("txn_count_30d"),
        (spend / n).alias("avg_amount_30d"),
        F.col("spend_volatility_30d"),
        F.col("merchant_diversity_30d"),
        recency_days(F.col("_last"), as_of).alias("recency_days"),
        low_activity_flag(n, max_txns).alias("low_activity_flag_30d"),
        (F.coalesce(F.col("_high"), F.lit(0)) / n).alias("high_value_txn_ratio_30d"),
    ]


def account_profile(rows: DataFrame, as_of, max_txns: int = 2, share: bool = False) -> DataFrame:
    """The gold profile: one row per account over rows already restricted to the window.

    ``rows`` must be silver rows (decimal amounts > 0, non-NULL accounts).
    """
    if share:
        rows = materialize(rows)
    stats = rows.groupBy("account_id").agg(
        total_spend().alias("_spend"),
        txn_count().alias("_n"),
        spend_volatility().alias("spend_volatility_30d"),
        merchant_diversity().alias("merchant_diversity_30d"),
        F.max("event_time").alias("_last"),
    )
    if share:
        stats = materialize(stats)
    high = high_value_counts(rows, stats, ["account_id"])
    as_of_expr = F.lit(as_date(as_of))
    return stats.join(high, "account_id", "left").select(
        "account_id", *_profile_columns(as_of_expr, max_txns), as_of_expr.alias("process_date"))


def gold_account_risk(silver: DataFrame, as_of, days: int = 30, share: bool = True) -> DataFrame:
    """Gold at ``as_of``: the profile over the trailing window, with ``process_date``.

    With ``share`` the window's rows are computed once (checkpointed) and
    read by the profile's three branches, so the source is scanned and
    deduplicated once.
    """
    rows = silver.transform(lambda d: trailing_window(d, as_of, days)).transform(positive_amounts)
    rows = rows.where(F.col("account_id").isNotNull()).select("account_id", "amount", "merchant_id", "event_time")
    return account_profile(rows, as_of, share=share).select(*GOLD_COLUMNS, "process_date")


def high_value_transactions(silver: DataFrame, as_of, days: int = 30, multiple: int = 2) -> DataFrame:
    """Each window row with its account's window mean and whether it is at least twice that mean.

    The totals are stored before the join: adaptive execution splits a hot
    account's rows only when the join's other side is not aggregated in the same plan.
    """
    rows = trailing_window(silver, as_of, days).transform(positive_amounts)
    stats = rows.groupBy("account_id").agg(F.sum("amount").alias("_spend"), F.count(F.lit(1)).alias("_n"))
    joined = rows.join(materialize(stats), "account_id")
    hit = F.col("amount") * F.col("_n").cast("decimal(20,0)") >= F.col("_spend") * F.lit(multiple)
    return joined.select(
        "account_id", "transaction_id", "amount", "merchant_id", "event_time",
        (F.col("_spend").cast("double") / F.col("_n")).alias("account_mean"),
        F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias("is_high_value"),
    )


def window_dates(dates: DataFrame, days: int = 30) -> DataFrame:
    """Each process date with every event date of its window."""
    window = F.sequence(F.date_sub("process_date", days), F.col("process_date"))
    return dates.select("process_date", F.explode(window).alias("event_date"))


def pair_with_snapshots(rows: DataFrame, dates: DataFrame, days: int = 30) -> DataFrame:
    """Pair each row with every process date whose window holds it.

    Each process date is expanded to the ``days + 1`` event dates of its
    window and joined on ``event_date``: an equality join in which only real
    pairs arise.
    """
    return rows.join(window_dates(dates, days), "event_date")


def _window_spans(numbered: DataFrame, days: int) -> DataFrame:
    """For each event date, the number of the first process date whose window holds it and of the first after that no longer does."""
    window = F.sequence(F.date_sub("process_date", days), F.col("process_date"))
    return (numbered.select("number", F.explode(window).alias("event_date"))
            .groupBy("event_date").agg(F.min("number").alias("enters"), (F.max("number") + 1).alias("leaves")))


def _changes(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """What each account gains and loses at each process date: at most two rows for a transaction.

    A transaction adds to the totals at the date it enters the windows and
    subtracts where it leaves them.  For distinct merchants, a visit counts
    until it leaves or the next visit to the same merchant takes over.  What
    enters and leaves together is added up first.  Merchants are counted apart
    from the totals: there are more visits, and they don't need the totals'
    wide decimals.
    """
    cents = (F.col("amount") * 100).cast("decimal(19,0)")
    moving = rows.join(spans, "event_date")
    totals = moving.groupBy("account_id", "enters", "leaves").agg(
        F.sum(cents).alias("cents"), F.sum(cents * cents).alias("squares"), F.count(F.lit(1)).alias("n"), F.max("event_date").alias("last"))
    totals = totals.select("account_id", F.inline(F.array(
        F.struct(F.col("enters").alias("number"), "cents", "squares", "n", "last"),
        F.struct(F.col("leaves").alias("number"), (-F.col("cents")).alias("cents"), (-F.col("squares")).alias("squares"),
                 (-F.col("n")).alias("n"), F.lit(None).cast("date").alias("last"))))).groupBy("account_id", "number").agg(
        *(F.sum(c).alias(c) for c in ("cents", "squares", "n")), F.max("last").alias("last"))
    visits = moving.where(F.col("merchant_id").isNotNull()).groupBy("account_id", "merchant_id", "enters").agg(F.max("leaves").alias("leaves"))
    following = F.lead("enters").over(Window.partitionBy("account_id", "merchant_id").orderBy("enters"))
    merchants = visits.select("account_id", "enters", F.least("leaves", following).alias("leaves")).select("account_id", F.inline(F.array(
        F.struct(F.col("enters").alias("number"), F.lit(1).alias("merchants")), F.struct(F.col("leaves").alias("number"), F.lit(-1).alias("merchants")))))
    merchants = merchants.groupBy("account_id", "number").agg(F.sum("merchants").alias("merchants"))
    # Every visit is a transaction too, so the totals have a row wherever the merchants change.
    return totals.join(merchants, ["account_id", "number"], "left").withColumn("merchants", F.coalesce("merchants", F.lit(0)))


def _sample_deviation() -> Column:
    """Standard deviation of amounts from exact sums in cents; sums beyond 38 digits fall back to doubles."""
    n, cents, squares = F.col("n").cast("decimal(18,0)"), F.col("cents"), F.col("squares")
    exact = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(cents, cents)).cast("double")
    rough = F.col("n") * squares.cast("double") - cents.cast("double") * cents.cast("double")
    spread = F.greatest(F.coalesce(exact, rough), F.lit(0.0))
    return F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n").cast("double") * (F.col("n") - 1))) / 100)


def _high_value_by_state(rows: DataFrame, states: DataFrame, spans: DataFrame, days: int, multiple: int = 2) -> DataFrame:
    """Per account and state, the number of its transactions of at least ``multiple`` times the state's mean, as ``_high``.

    A transaction counts in the state in which it enters the windows and in
    those that follow until it leaves.  Each state therefore carries the limits
    of the few that can follow, so transactions are joined by account and
    entry, never copied to their windows, and only those over a limit go on.
    """
    # The least number of cents that reaches the limit, exactly.
    least = F.expr(f"({multiple} * cents + n - 1) div n")
    ahead = Window.partitionBy("account_id").orderBy("number").rangeBetween(Window.currentRow, days)
    # Two lists of plain numbers, never null, take a third of the memory of one list of pairs.
    limits = states.select("account_id", "number", F.collect_list("number").over(ahead).alias("state"), F.collect_list(least).over(ahead).alias("least"))
    entering = rows.join(spans, "event_date").select(
        "account_id", F.col("enters").alias("number"), "leaves", (F.col("amount") * 100).cast("long").alias("paid"))
    return (entering.join(limits, ["account_id", "number"]).select("account_id", "leaves", "paid", F.inline(F.arrays_zip("state", "least")))
            .where((F.col("state") < F.col("leaves")) & (F.col("paid") >= F.col("least")))
            .groupBy("account_id", F.col("state").alias("number")).agg(F.count(F.lit(1)).alias("_high")))


def account_snapshots(silver: DataFrame, dates: DataFrame, days: int = 30) -> DataFrame:
    """One gold profile per account and process date, for all dates in one pass.

    Running sums of the changes give every window's totals, so a transaction
    is not copied to each window that holds it.  An account's state lasts from
    one change to the next and is expanded to its process dates at the very
    end.  A snapshot for date d uses only events before d + 1 day, so later
    transactions never change it.
    """
    with small_tasks(silver.sparkSession):
        rows = positive_amounts(silver).where(F.col("account_id").isNotNull())
        rows = materialize(rows.select("account_id", "amount", "merchant_id", "event_date"))
        # One row for each process date, so one task can number them.
        numbered = materialize(dates.select("process_date", F.row_number().over(Window.orderBy("process_date")).alias("number")))
        spans = F.broadcast(_window_spans(numbered, days))  # one row for each calendar day
        so_far = Window.partitionBy("account_id").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        following = F.lead("number").over(Window.partitionBy("account_id").orderBy("number"))
        # After its last change an account has no rows left in any window.
        states = materialize(_changes(rows, spans).select(
            "account_id", "number", following.alias("until"), *(F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in (
                ("cents", "decimal(38,0)"), ("squares", "decimal(38,0)"), ("n", "long"), ("merchants", "long"))),
            F.max("last").over(so_far).alias("last")).where(F.col("n") > 0))
        high = materialize(_high_value_by_state(rows, states, spans, days))
    stats = states.join(high, ["account_id", "number"], "left").select(
        "account_id", F.explode(F.sequence("number", F.col("until") - 1)).alias("number"),
        (F.col("cents").cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias("_spend"), F.col("n").alias("_n"),
        _sample_deviation().alias("spend_volatility_30d"), F.col("merchants").alias("merchant_diversity_30d"), F.col("last").alias("_last"), "_high")
    return stats.join(F.broadcast(numbered), "number").select("account_id", "process_date", *_profile_columns(F.col("process_date")))


def last_event_before(silver: DataFrame, as_of) -> DataFrame:
    """Per account, the latest event time before ``as_of`` + 1 day."""
    _, end = window_bounds(as_of, 0)
    return (silver.where((F.col("event_time") < F.lit(end)) & F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.max("event_time").alias("_last")))


def with_dormant_accounts(profile: DataFrame, silver: DataFrame, as_of) -> DataFrame:
    """Add accounts with history up to ``as_of`` but no window rows: zero activity, true recency."""
    as_of_lit = F.lit(as_date(as_of))
    dormant = last_event_before(silver, as_of).join(profile.select("account_id"), "account_id", "left_anti")
    added = dormant.select(
        "account_id",
        F.lit(0.0).alias("spend_30d"),
        F.lit(0).cast("long").alias("txn_count_30d"),
        F.lit(None).cast("double").alias("avg_amount_30d"),
        F.lit(None).cast("double").alias("spend_volatility_30d"),
        F.lit(0).cast("long").alias("merchant_diversity_30d"),
        recency_days(F.col("_last"), as_of_lit).alias("recency_days"),
        F.lit(1).alias("low_activity_flag_30d"),
        F.lit(0.0).alias("high_value_txn_ratio_30d"),
        as_of_lit.alias("process_date"),
    )
    return profile.select(*GOLD_COLUMNS, "process_date").unionByName(added)


def account_totals(df: DataFrame, key: str = "account_id", amount: str = "amount") -> DataFrame:
    """Net amount and row count per account, with no window and no sign filter."""
    return df.groupBy(key).agg(F.sum(amount).alias("total_amount"), F.count(F.lit(1)).alias("txn_rows"))
