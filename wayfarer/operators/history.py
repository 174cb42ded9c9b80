"""Running per-entity histories without a window over the whole entity.

A driver's history at trip ``t`` is every trip of the driver requested at or before ``t``
(ties included). Windows partitioned by driver alone would put a fleet account - which may
hold a large share of all trips - into one task. Instead the timeline is cut into time
buckets (a day by default):

1. per (driver, bucket) totals, partially aggregated before the shuffle;
2. per-driver prefix sums over buckets - one row per active driver-day, small;
3. windows partitioned by (driver, bucket), offset by the prefix.

Every shuffle is keyed by (driver, bucket) or finer, so one driver's trips spread over as many
tasks as it has active buckets. The results equal a window over the whole driver.

Most drivers have few trips a day, so for them the buckets would be as many as the trips.
:func:`running_shares` therefore cuts only the timelines of busy drivers and shuffles all other
rows once, to a plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"            # 1-based position in (time, tiebreak) order within the entity
RANK_FLAGS = "_rank_flags"  # flagged rows among positions 1.._rank
HIST_N = "_hist_n"        # rows with time <= this row's time (ties included)
HIST_FLAGS = "_hist_flags"  # flagged rows among them
BOUNDED = "_bounded"      # flagged share of a bounded part of the history
BUSY = 200_000            # rows of one entity that a single window may hold


def flag_of(cond: Column) -> Column:
    """A condition as 0/1, NULL counted as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def with_history(df: DataFrame, key: str, ts: str, tiebreak: str, flag: str, grain: str = "day",
                 max_rank: int | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Add running counts to every row with non-NULL ``key`` and ``ts``; other rows are dropped.

    Adds ``_rank``, ``_rank_flags``, ``_hist_n`` and ``_hist_flags`` (see module constants) and the
    time bucket, ``_bucket``, of each row.
    ``flag`` names an integer 0/1 column. With ``max_rank`` only rows whose rank can be at most
    ``max_rank`` are kept and ranked (buckets after the first ``max_rank`` rows are pruned
    before any sorting); ``_hist_*`` are then not computed.
    If ``df`` holds only the later part of each history, ``earlier`` tells what came before it:
    ``key, _bucket, _bn, _bf`` with the rows and flagged rows of earlier, possibly longer, buckets.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        "_bucket", F.date_trunc(grain, F.col(ts)))
    buckets = valid.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_bn"), F.sum(flag).alias("_bf"))
    if earlier is not None:
        buckets = buckets.unionByName(earlier)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        key, "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bf").over(before), F.lit(0)).alias("_off_f"),
    )
    if max_rank is not None:
        buckets = buckets.where(F.col("_off_n") < F.lit(max_rank))
    rows = valid.join(buckets, [key, "_bucket"], "inner")
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(RANK, F.col("_off_n") + F.row_number().over(in_bucket)).withColumn(
        RANK_FLAGS, F.col("_off_f") + F.sum(flag).over(upto))
    if max_rank is not None:
        return rows.where(F.col(RANK) <= F.lit(max_rank)).drop("_bucket", "_off_n", "_off_f")
    peers = Window.partitionBy(key, "_bucket", ts)
    rows = rows.withColumn(HIST_N, F.max(RANK).over(peers)).withColumn(HIST_FLAGS, F.max(RANK_FLAGS).over(peers))
    return rows.drop("_off_n", "_off_f")


def first_n_per_key(df: DataFrame, key: str, ts: str, tiebreak: str, n: int, grain: str = "day") -> DataFrame:
    """The first ``n`` rows per ``key`` in (``ts``, ``tiebreak``) order, with ``_rank``.

    Rows with NULL ``key`` or ``ts`` are skipped. Only buckets that start before rank ``n`` are
    sorted, so the work is proportional to the kept rows plus one bucket per key.
    """
    d = df.withColumn("_one", F.lit(0))
    return with_history(d, key, ts, tiebreak, "_one", grain=grain, max_rank=n).drop("_one", RANK_FLAGS)


def bounded_rate(hist: DataFrame, key: str, n: int = 100, end: str = "first", heads: DataFrame | None = None) -> DataFrame:
    """Flagged share over a bounded part of each row's history; returns ``hist`` with ``_bounded``.

    ``hist`` comes from :func:`with_history`. The history of a row is positions 1.._hist_n.

    * ``end="first"``: share among its first ``min(n, _hist_n)`` positions. Up to ``n`` rows
      that is the whole history; beyond, it is the entity's first ``n`` rows - one value per
      entity, which is first given to each of its buckets and joined on (key, bucket), so that
      a busy entity's rows do not meet in one task. ``heads`` (``key, head_flags``) gives the flagged
      rows among the first ``n`` of entities whose first ``n`` rows are not in ``hist``.
    * ``end="last"``: share among its last ``min(n, _hist_n)`` positions: running flags at
      ``_hist_n`` minus those at ``_hist_n - n``, looked up by an equi-join on (key, rank) -
      unique keys, so the join has no hot key.
    """
    if end not in ("first", "last"):
        raise ValueError("end must be 'first' or 'last'")
    cap = F.least(F.col(HIST_N), F.lit(n))
    if end == "first":
        head = hist.where(F.col(RANK) == F.lit(n)).select(F.col(key).alias("_bk"), F.col(RANK_FLAGS).alias("_head_f"))
        if heads is not None:
            head = head.unionByName(heads.select(F.col(key).alias("_bk"), F.col("head_flags").alias("_head_f")))
        head = hist.groupBy(F.col(key).alias("_bk"), F.col("_bucket").alias("_bb")).agg(F.count("*").alias("_rows")).join(head, "_bk").drop("_rows")
        out = hist.join(head, (hist[key] == head["_bk"]) & (hist["_bucket"] == head["_bb"]), "left")
        num = F.when(F.col(HIST_N) <= F.lit(n), F.col(HIST_FLAGS)).otherwise(F.col("_head_f"))
        return out.withColumn("_bounded", F.try_divide(num.cast("double"), cap.cast("double"))).drop("_bk", "_bb", "_head_f")
    back = hist.select(F.col(key).alias("_bk"), F.col(RANK).alias("_brank"), F.col(RANK_FLAGS).alias("_back_f"))
    out = hist.join(back, (hist[key] == F.col("_bk")) & ((F.col(HIST_N) - F.lit(n)) == F.col("_brank")), "left")
    num = F.col(HIST_FLAGS) - F.coalesce(F.col("_back_f"), F.lit(0))
    return out.withColumn("_bounded", F.try_divide(num.cast("double"), cap.cast("double"))).drop("_bk", "_brank", "_back_f")


def running_shares(df: DataFrame, key: str, ts: str, tiebreak: str, flag: str, n: int = 100, end: str = "first",
                   earlier: DataFrame | None = None, heads: DataFrame | None = None, busy: int = BUSY) -> DataFrame:
    """Running counts and the bounded share of every row: ``_rank``, ``_rank_flags``, ``_hist_n``, ``_hist_flags``, ``_bounded``.

    The results are those of :func:`with_history` and :func:`bounded_rate`, which here serve only
    entities with more than ``busy`` rows; the others' rows are shuffled once. ``df`` may hold copies of
    rows, equal in all columns: they count once. ``earlier`` and ``heads`` are those of the two functions,
    for ``end="first"``.
    """
    if end not in ("first", "last"):
        raise ValueError("end must be 'first' or 'last'")
    df = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    # at most one key for each ``busy`` rows, so the list is small
    crowded = F.broadcast(df.groupBy(F.col(key).alias("_busy")).agg(F.count("*").alias("_rows")).where(F.col("_rows") > busy).select("_busy"))
    is_busy = F.col(key) == F.col("_busy")
    cut = with_history(df.join(crowded, is_busy, "left_semi").dropDuplicates([tiebreak]), key, ts, tiebreak, flag, earlier=earlier)
    cut = bounded_rate(cut, key, n=n, end=end, heads=heads)

    in_order = Window.partitionBy(key).orderBy(ts, tiebreak)
    before = F.lag(tiebreak).over(in_order)
    rows = df.join(crowded, is_busy, "left_anti").withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col(tiebreak)))
    off_n = off_flags = off_head = F.lit(0)
    if earlier is not None:
        past = earlier.groupBy(key).agg(F.sum("_bn").alias("_off_n"), F.sum("_bf").alias("_off_f"))
        if heads is not None:
            past = past.join(heads, key, "left")
        rows = rows.join(past, key, "left")
        off_n, off_flags = F.coalesce("_off_n", F.lit(0)), F.coalesce("_off_f", F.lit(0))
        off_head = F.when(off_n >= n, F.col("head_flags")).otherwise(off_flags) if heads is not None else off_flags
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left_out = F.coalesce(F.sum(flag).over(in_order.rowsBetween(Window.unboundedPreceding, -n)), F.lit(0))
    rows = rows.withColumns({RANK: off_n + F.row_number().over(in_order), RANK_FLAGS: off_flags + F.sum(flag).over(upto), "_left_out": left_out})
    with_ties = Window.partitionBy(key).orderBy(ts)
    head = off_head + F.sum(F.when(F.col(RANK) <= n, F.col(flag)).otherwise(0)).over(with_ties)
    counts = {HIST_N: F.max(RANK).over(with_ties), HIST_FLAGS: F.max(RANK_FLAGS).over(with_ties)}
    part = head if end == "first" else F.max(RANK_FLAGS).over(with_ties) - F.max("_left_out").over(with_ties)
    rows = rows.withColumns(counts | {"_part": part})
    rows = rows.withColumn(BOUNDED, F.try_divide(F.col("_part").cast("double"), F.least(F.col(HIST_N), F.lit(n)).cast("double")))
    columns = [*df.columns, RANK, RANK_FLAGS, HIST_N, HIST_FLAGS, BOUNDED]
    return rows.select(columns).unionByName(cut.select(columns))
