"""Joins of a large fact table to a dimension keyed by a possibly hot key.

A single client address, product or phone can carry a third of all rows, so
a plain hash join would put that third into one task. ``salted_lookup_join``
finds the hot keys first (keys holding more than a small share of the fact
rows; there can be at most ``1 / share`` of them, so that table has a proven
size bound and is broadcast). Each hot key's fact rows are spread over a
number of salt buckets that grows with the key's row count, and only that
key's dimension row is copied into each of its buckets. Other keys join as
usual with salt 0, so the dimension is never copied as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the fact rows.
HOT_SHARE = 0.001
# Target fact rows per salt bucket of a hot key, and the fewest buckets a hot key gets.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8


def hot_keys(keys: DataFrame, key: str, share: float = HOT_SHARE, rows_per_bucket: int = ROWS_PER_BUCKET,
             min_buckets: int = MIN_BUCKETS) -> DataFrame:
    """``(_hk, _hb)``: each key of ``keys`` holding more than ``share`` of its
    rows, with its salt bucket count. At most ``1 / share`` rows."""
    counts = keys.groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_hn"))
    total = counts.agg(F.sum("_hn")).scalar()
    buckets = F.greatest(F.lit(min_buckets), F.ceil(F.col("_hn") / rows_per_bucket)).cast("int")
    return counts.filter(F.col("_hk").isNotNull() & (F.col("_hn") > total * share)).select("_hk",
                                                                                            buckets.alias("_hb"))


def salted_lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       spread_col: str, how: str = "left", hot: DataFrame | None = None) -> DataFrame:
    """``facts`` joined to ``dim`` on ``fact_key = dim_key``, with hot keys split.

    ``dim`` must hold at most one row per key; the result then has exactly one
    row per fact row for a left join. ``spread_col`` is a fact column with many
    distinct values (a request id) that picks each hot fact row's bucket.
    ``hot`` may give the hot keys (see ``hot_keys``) from a cheaper source
    whose keys include the facts' keys; by default they are counted on
    ``facts``.
    """
    if hot is None:
        hot = hot_keys(facts.select(fact_key), fact_key)
    hot = F.broadcast(hot)
    salt = "_salt"
    f = facts.join(hot, facts[fact_key] == hot["_hk"], "left")
    f = f.withColumn(salt, F.when(F.col("_hb").isNotNull(),
                                  F.pmod(F.xxhash64(F.col(spread_col)), F.col("_hb"))).otherwise(F.lit(0))
                     .cast("int")).drop("_hk", "_hb")
    d = dim.join(hot, dim[dim_key] == hot["_hk"], "left")
    d = d.withColumn(salt, F.explode(F.when(F.col("_hb").isNotNull(), F.sequence(F.lit(0), F.col("_hb") - 1))
                                     .otherwise(F.array(F.lit(0))))).drop("_hk", "_hb")
    cond = (f[fact_key] == d[dim_key]) & (f[salt] == d[salt])
    return f.join(d, cond, how).drop(f[salt]).drop(d[salt])


def as_of_join(facts: DataFrame, history: DataFrame, fact_key: str, fact_time: str, key: str, time: str,
               result: str, unit: str = "hour") -> DataFrame:
    """Each fact with the last row of its key's ``history`` not after it, as the struct ``result``, or null.

    Facts and history are merged in time order, so no pairs are formed. A key's time is cut into
    ``unit`` slices that are merged apart, and each begins with the last row of the slices before it.
    So a hot key's facts spread over as many tasks as it has slices. ``history`` holds at most one row per key
    and time.
    """
    row = F.struct(*history.columns)
    known = history.select(F.col(key).alias("_key"), F.date_trunc(unit, time).alias("_slice"), F.col(time).alias("_at"),
                           row.alias(result))
    told = facts.select(F.col(fact_key).alias("_key"), F.date_trunc(unit, fact_time).alias("_slice"),
                        F.col(fact_time).alias("_at"), F.struct(*facts.columns).alias("_fact"))
    # One short row per key and slice: the last of its history, carried on to the slices after it.
    ends = told.select("_key", "_slice").distinct().withColumn(result, F.lit(None).cast(known.schema[result].dataType)) \
        .unionByName(known.groupBy("_key", "_slice").agg(F.max_by(result, "_at").alias(result)))
    ends = ends.groupBy("_key", "_slice").agg(F.max(result).alias(result))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_slice", F.col("_slice").alias("_at"), F.last(result, True).over(before).alias(result)) \
        .where(F.col(result).isNotNull())
    nothing = F.lit(None).cast(told.schema["_fact"].dataType)
    merged = (carried.select("*", F.lit(0).alias("_kind"), nothing.alias("_fact"))
              .unionByName(known.select("*", F.lit(1).alias("_kind"), nothing.alias("_fact")))
              .unionByName(told.select("*", F.lit(2).alias("_kind"), F.lit(None).cast(known.schema[result].dataType).alias(result))))
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return merged.withColumn(result, F.last(result, True).over(so_far)).where("_kind = 2").select("_fact.*", result)
