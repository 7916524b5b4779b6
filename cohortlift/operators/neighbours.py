"""The nearest controls of every treated score, several at a time.

Controls are numbered once upwards and once downwards by score, so the k nearest on either side
of a score are those with the next k numbers.  That is an equality join, whatever lies between:
no window reaches over the whole table, and no bucket border matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage
from cohortlift.operators.ordering import DEFAULT_BUCKETS, with_counts_below


def nearest_controls(treated: DataFrame, controls: DataFrame, k: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``score, near`` for every distinct ``score`` of ``treated``: its ``k`` nearest rows of
    ``controls`` (all, if fewer), nearest first.

    ``controls`` has the columns ``score``, ``id`` and any others; each entry of ``near`` holds
    ``distance`` and all of them.  Equally near: lower score first, then lower id.  Missing scores
    match nothing, and without controls there are no rows.
    """
    known = F.col("score").isNotNull() & ~F.isnan("score")
    # No score needs more than k of its equals; Spark keeps k of each before it shuffles them.
    place = F.row_number().over(Window.partitionBy("score").orderBy("id"))
    kept = cut_lineage(controls.where(known).withColumn("_place", place).where(F.col("_place") <= k))
    scores = treated.where(known).select("score").distinct()
    sizes = kept.select("score", F.lit(1).alias("_here")).unionByName(scores.select("score", F.lit(0).alias("_here")))
    sizes = sizes.groupBy("score").agg(F.sum("_here").alias("_here"))
    ordered = cut_lineage(with_counts_below(sizes, [], "score", ["_here"], buckets))
    up_to, above = F.col("_here_below") + F.col("_here"), F.lit(kept.count()) - F.col("_here_below") - F.col("_here")

    def numbers(*found) -> list:
        """One row for each number in an order: upwards (1) or downwards (-1)."""
        return F.explode(F.array(*[F.struct(F.lit(way).alias("_way"), n.cast("long").alias("_number")) for way, n in found])).alias("_n")

    control = F.struct("score", *[c for c in controls.columns if c != "score"]).alias("control")
    numbered = kept.join(ordered, "score").select(control, numbers((1, F.col("_here_below") + F.col("_place")), (-1, above + F.col("_place"))))
    wanted = scores.join(ordered, "score").select("score", numbers(*[(way, start + i) for way, start in ((1, up_to), (-1, above)) for i in range(1, k + 1)]))
    found = wanted.select("score", "_n.*").join(numbered.select("control", "_n.*"), ["_way", "_number"])
    near = F.struct(F.abs(F.col("score") - F.col("control.score")).alias("distance"), "control.*")
    return found.groupBy("score").agg(F.slice(F.array_sort(F.collect_list(near)), 1, k).alias("near"))
