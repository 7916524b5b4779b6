"""Hierarchical weighted hash placement of documents into shards.

A placement tree has regions, racks and shards, each with a weight.  A row goes down
the tree by one weighted hash draw per level: every child draws ``-ln(u) / weight``
with ``u`` hashed from the row's key and the child's name, and the lowest draw wins.
Draws do not depend on siblings, so a change of weights below one node moves rows only
into, out of or inside the subtrees whose weights changed.  A new region takes rows
only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# {region: {rack: {shard number: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]

_DRAWS = 2.0**53


def balanced_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2, founded: int = 8) -> Tree:
    """A tree of equally weighted shards.

    The first ``founded`` shards fill racks and regions, the last of which may be partly filled.
    Each later one stands in a region of its own, as ``with_new_region`` adds it, so from there on
    a tree of one more shard takes rows only into that shard.
    """
    tree: Tree = {}
    for shard in range(min(shards, founded)):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region{rack // racks_per_region}", {})
        region.setdefault(f"rack{rack}", {})[shard] = 1.0
    for _ in range(founded, shards):
        tree = with_new_region(tree)
    return tree


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, alone in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, children: dict, weights: list[float], value) -> Column:
    """The child with the lowest weighted draw."""
    if len(children) == 1:
        return F.lit(value(next(iter(children))))
    draws = []
    for name, weight in zip(children, weights, strict=True):
        u = (F.pmod(F.xxhash64(key, F.lit(str(name))), F.lit(1 << 53)) + 1) / F.lit(_DRAWS)
        draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(value(name)).alias("child")))
    return F.least(*draws)["child"]


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _by_case(on: Column, choices: dict[str, Column]) -> Column:
    case = None
    for name, chosen in choices.items():
        case = F.when(on == name, chosen) if case is None else case.when(on == name, chosen)
    return case


def place(docs: DataFrame, tree: Tree, key: str, into: str) -> DataFrame:
    """Add the integer column ``into`` with each row's shard.

    Only ``key`` and the tree decide; rows with a null key all share one shard.
    """
    region, rack = f"__{into}_region", f"__{into}_rack"
    draw = lambda node, value=str: _draw(F.col(key), node, [_weight(x) for x in node.values()], value)
    racks = {name: shards for children in tree.values() for name, shards in children.items()}
    return (
        docs.withColumn(region, draw(tree))
        .withColumn(rack, _by_case(F.col(region), {name: draw(node) for name, node in tree.items()}))
        .withColumn(into, _by_case(F.col(rack), {name: draw(node, int) for name, node in racks.items()}).cast("int"))
        .drop(region, rack)
    )


def with_slots(placed: DataFrame, shard: str, order: list[str], rows_per_bucket: int = 50_000) -> DataFrame:
    """Add ``slot``: each row's position in its shard, from 0 without gaps.

    Rows are numbered inside hash buckets of about ``rows_per_bucket`` rows and shifted
    by the sizes of the buckets before, so no task sees a whole shard.  ``order`` names
    the columns that tell rows apart; rows equal in all of them are interchangeable.
    """
    buckets = max(1, math.ceil(placed.count() / rows_per_bucket))
    placed = placed.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = placed.groupBy(shard, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(shard, "__bucket").orderBy(*order)
    return (
        placed.withColumn("__at", F.row_number().over(inside) - 1)
        .join(starts, [shard, "__bucket"])
        .withColumn("slot", (F.col("__start") + F.col("__at")).cast("long"))
        .drop("__bucket", "__at", "__start")
    )


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Place every document of ``<sf_dir>/documents.parquet`` by its id.

    Returns doc_id, size (UTF-8 bytes plus one; a null text has none), text_crc32, law
    (``key``: the id and the tree decide), shard, slot, and grown_shard, the place once
    one more shard stands in a region of its own.  Null ids share one shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = balanced_tree(shards)
    placed = place(place(docs, tree, "doc_id", "shard"), with_new_region(tree), "doc_id", "grown_shard")
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
