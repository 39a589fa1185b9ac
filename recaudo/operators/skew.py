"""Per-key ordered operators that stay balanced when one key holds a large share of rows.

A window partitioned by a key alone sends every row of that key to one task. The
operators here split each key by calendar day, work inside (key, day) buckets, and
bridge buckets with small per-(key, day) summaries whose windows hold at most one
row per day. A key holding a third of all rows is thus spread over as many tasks
as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right
    for c in cols:
        r = r.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"__r_{c}" for c in cols])


def lag_within_key_by_day(rows: DataFrame, key: str, ts: str, tiebreak: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = previous row's ``value`` within ``key``, rows ordered by (ts, tiebreak), NULLs first.

    Equivalent to ``lag(value) over (partition by key order by ts, tiebreak)``.
    """
    b = rows.withColumn("__day", F.to_date(F.col(ts)))
    inner = Window.partitionBy(key, "__day").orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
    b = b.withColumn("__prev_in", F.lag(value).over(inner)).withColumn("__rn", F.row_number().over(inner))
    last = b.groupBy(key, "__day").agg(
        F.max_by(F.col(value), F.struct(F.col(ts), F.col(tiebreak))).alias("__last"))
    across = Window.partitionBy(key).orderBy(F.col("__day").asc_nulls_first())
    bridge = last.withColumn("__prev_day_last", F.lag("__last").over(across)).drop("__last")
    joined = _null_safe_join(b, bridge, [key, "__day"])
    return (joined.withColumn(out, F.when(F.col("__rn") == 1, F.col("__prev_day_last")).otherwise(F.col("__prev_in")))
            .drop("__day", "__prev_in", "__rn", "__prev_day_last"))


def count_events_up_to(points: DataFrame, events: DataFrame, key: str, ts: str) -> DataFrame:
    """For each distinct (key, ts) of ``points``: its multiplicity times the events of that key at or before ts.

    Returns (key, ts, points, events_up_to). Exact; no pairs are built: events and
    points are merged into one time-ordered stream per (key, day), and whole earlier
    days contribute through a running total over per-day counts.
    """
    ev = events.groupBy(key, F.to_date(ts).alias("__day"), ts).agg(F.count("*").alias("__n"))
    pt = points.groupBy(key, F.to_date(ts).alias("__day"), ts).agg(F.count("*").alias("points"))
    day_tot = ev.groupBy(key, "__day").agg(F.sum("__n").alias("__day_n"))
    pt_days = pt.select(key, "__day").distinct().withColumn("__day_n", F.lit(0).cast("long"))
    days = day_tot.unionByName(pt_days).groupBy(key, "__day").agg(F.sum("__day_n").alias("__day_n"))
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("__before", F.coalesce(F.sum("__day_n").over(before), F.lit(0)))

    stream = (ev.select(key, "__day", ts, F.lit(0).alias("__kind"), "__n", F.lit(0).cast("long").alias("points"))
              .unionByName(pt.select(key, "__day", ts, F.lit(1).alias("__kind"), F.lit(0).cast("long").alias("__n"), "points")))
    w = (Window.partitionBy(key, "__day").orderBy(F.col(ts), F.col("__kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stream = stream.withColumn("__within", F.sum("__n").over(w)).where("__kind = 1")
    out = stream.join(days.select(key, "__day", "__before"), [key, "__day"], "left")
    return out.select(key, ts, "points",
                      ((F.col("__before") + F.col("__within")) * F.col("points")).cast("long").alias("events_up_to"))
