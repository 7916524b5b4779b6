"""Global order without a single task.

Ranks, exact quantiles and rank tests need, for every distinct value, how
many rows lie strictly below it.  An unpartitioned window would put every
row on one task.  Instead the caller first counts rows per distinct value
(which also collapses hot values), the value range is cut into buckets at
approximate quantiles, windows run inside each bucket, and bucket totals
carry the running count across buckets through a table of one row per
bucket.  The cuts are fixed as literals so every branch of the plan sees the
same ones; they only affect balance, never the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage

DEFAULT_BUCKETS = 256


def value_cuts(
    df: DataFrame, group_cols: list[str], value: str, buckets: int = DEFAULT_BUCKETS
) -> dict[tuple, list[float]]:
    """Approximate quantile cuts of ``value`` per group (a bounded summary:
    at most ``buckets - 1`` numbers per group)."""
    if buckets <= 1:
        return {}
    probs = [i / buckets for i in range(1, buckets)]
    agg = df.groupBy(*group_cols).agg(F.percentile_approx(value, probs, 10000).alias("_q"))
    cuts = {}
    for row in agg.collect():
        q = row["_q"] or []
        cuts[tuple(row[g] for g in group_cols)] = sorted(set(float(x) for x in q if x is not None))
    return cuts


def bucket_of(group_cols: list[str], value: str, cuts: dict[tuple, list[float]]) -> Column:
    """Bucket number: how many cuts lie strictly below the value, so equal
    values always share a bucket."""
    v = F.col(value)
    out = F.lit(0)
    for key, cs in cuts.items():
        if not cs:
            continue
        # One short lambda over a literal array: compiles in a moment, where
        # an expression tree of 2 * cuts comparisons per group took seconds.
        arr = F.array(*[F.lit(c) for c in cs])
        n_below = F.size(F.filter(arr, lambda c: c < v))
        match = F.lit(True)
        for g, k in zip(group_cols, key):
            match = match & (F.col(g) == F.lit(k)) if k is not None else match & F.col(g).isNull()
        out = F.when(match, n_below).otherwise(out)
    return out


def with_counts_below(
    counts: DataFrame,
    group_cols: list[str],
    value: str,
    count_cols: list[str],
    buckets: int = DEFAULT_BUCKETS,
    materialised: bool = False,
) -> DataFrame:
    """For a table with one row per (group, distinct value) and count columns,
    add ``<count>_below``: the sum of that count over strictly smaller values
    of the same group.  The counts table is used three times (cuts, bucket
    totals, windows), so it is materialised once in the checkpoint folder,
    unless the caller says it already is."""
    if not materialised:
        counts = cut_lineage(counts)
    cuts = value_cuts(counts, group_cols, value, buckets)
    b = counts.withColumn("_bucket", bucket_of(group_cols, value, cuts))
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in count_cols])
    across = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, bucket): bounded by groups x buckets, so safe to broadcast.
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(across), F.lit(0)).alias(f"_o_{c}") for c in count_cols],
    )
    # The optimiser may carry the bucket expression over to the other side of an equality of plain
    # columns, where the value does not exist; it leaves structs alone.
    offsets = offsets.withColumn("_key", F.struct("_bucket")).drop("_bucket")
    joined = b.withColumn("_key", F.struct("_bucket")).join(F.broadcast(offsets), [*group_cols, "_key"])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *counts.columns,
        *[
            (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below")
            for c in count_cols
        ],
    )


def exact_quantiles(
    values: DataFrame,
    group_cols: list[str],
    value: str,
    probs: list[float],
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[dict[tuple, int], dict[tuple, list[float | None]]]:
    """Exact quantiles with linear interpolation between order statistics
    (position ``p * (n - 1)``, 0-based), per group, without sorting a group
    on one task.  Returns ``(n per group, quantiles per group)``; NULL values
    are ignored."""
    counts = cut_lineage(
        values.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_t"))
    )
    ranked = with_counts_below(counts, group_cols, value, ["_t"], buckets, materialised=True)
    ns = {
        tuple(r[g] for g in group_cols): int(r["_n"])
        for r in counts.groupBy(*group_cols).agg(F.sum("_t").alias("_n")).collect()
    }
    targets: dict[tuple, list[tuple[int, int, float]]] = {}
    wanted: list[tuple[tuple, int]] = []
    for key, n in ns.items():
        rows = []
        for p in probs:
            pos = p * (n - 1)
            lo = int(pos // 1)
            hi = min(lo + 1, n - 1) if pos > lo else lo
            rows.append((lo, hi, pos - lo))
            wanted += [(key, lo), (key, hi)]
        targets[key] = rows
    if not wanted:
        return ns, {}
    cond = F.lit(False)
    for key, idx in set(wanted):
        m = F.lit(True)
        for g, k in zip(group_cols, key):
            m = m & (F.col(g) == F.lit(k)) if k is not None else m & F.col(g).isNull()
        cond = cond | (m & (F.col("_t_below") <= F.lit(idx)) & (F.lit(idx) < F.col("_t_below") + F.col("_t")))
    hits = ranked.where(cond).select(*group_cols, value, "_t_below", "_t").collect()
    by_key: dict[tuple, list] = {}
    for r in hits:
        by_key.setdefault(tuple(r[g] for g in group_cols), []).append((int(r["_t_below"]), int(r["_t"]), r[value]))

    def at(key: tuple, idx: int):
        for below, t, v in by_key.get(key, []):
            if below <= idx < below + t:
                return float(v)
        raise AssertionError("order statistic not found")

    out = {}
    for key, rows in targets.items():
        out[key] = [at(key, lo) + (at(key, hi) - at(key, lo)) * frac if frac else at(key, lo) for lo, hi, frac in rows]
    return ns, out
