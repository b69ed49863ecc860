"""Placing rows into weighted shards by a hash tree of regions, racks and shards.

At each level a row draws a number for every child, spread as the child's weight asks, and follows the lowest.
A draw depends on the key, the child's place in the tree and its weight alone. So when weights change, a row
moves only if it is drawn into a subtree that grew, or out of one that shrank; the rest stay where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.frames import documents, text_of

#: Weights of shards, by rack and region. Shards are numbered in this order from 0.
Tree = list[list[list[float]]]
#: Rows that one task numbers together; a shard is numbered in as many parts as its rows need.
ROWS_PER_PART = 10_000


def even_tree(regions: int = 4, racks: int = 2, shards: int = 5) -> Tree:
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """One more shard, in a region of its own, so that rows move into it and nowhere else."""
    return [*tree, [[weight]]]


def _draw(key: Column, place: Column, weights: Column) -> Column:
    """Position of the child drawn: the lowest of exponential draws with the children's weights as rates."""
    share = lambda i: (F.shiftrightunsigned(F.xxhash64(key, place, i), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.array_min(F.transform(
        weights, lambda weight, i: F.struct((-F.ln(share(i)) / weight).alias("draw"), i.alias("child"))))["child"]


def with_shard(df: DataFrame, key: str, tree: Tree, into: str = "shard") -> DataFrame:
    """Add the shard (int) of each row's key, replacing a column of that name.

    Equal keys share a shard, and so do all null keys. Other columns don't matter and pass through.
    """
    region, rack = "\0region", "\0rack"
    number = iter(range(sum(len(shards) for racks in tree for shards in racks)))
    weights = F.array(*[F.array(*[F.lit(shards) for shards in racks]) for racks in tree])
    numbers = F.array(*[F.array(*[F.lit([next(number) for _ in shards]) for shards in racks]) for racks in tree])
    rack_weights = F.array(*[F.lit([sum(shards) for shards in racks]) for racks in tree])
    k, r, place = F.col(f"`{key}`"), F.col(region), F.concat_ws("/", region, rack)
    df = df.withColumn(region, _draw(k, F.lit(""), F.lit([sum(map(sum, racks)) for racks in tree])))
    df = df.withColumn(rack, _draw(k, r.cast("string"), F.get(rack_weights, r)))
    shard = F.get(F.get(F.get(numbers, r), F.col(rack)), _draw(k, place, F.get(F.get(weights, r), F.col(rack))))
    return df.withColumn(into, shard).drop(region, rack)


def with_slot(df: DataFrame, group: str, rows: int, into: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without a gap, replacing a column of that name.

    Rows are dealt into parts by a hash of their values, parts are numbered apart, and each part starts after the
    ones before it. `rows` is about how many rows there are; it sets the number of parts. Repeated rows get slots
    of their own. All columns must be sortable.
    """
    part, start = "\0part", "\0start"
    values = [F.col(f"`{c}`") for c in df.columns if c.lower() != into.lower()]
    df = df.select(*values).withColumn(part, F.pmod(F.xxhash64(*values), F.lit(max(1, rows // ROWS_PER_PART))))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, part).count().select(
        group, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*values))
    return df.withColumn(into, within).join(starts, [group, part]).select(
        *values, (F.col(start) + F.col(into) - 1).cast("long").alias(into))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 40 and its slot there, and the shard it would have if there were one more."""
    docs = documents(spark, tables_dir)
    text = text_of()
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    tree = even_tree()
    placed = with_slot(with_shard(sized, "doc_id", tree), "shard", docs.count())
    grown = with_shard(placed, "doc_id", with_new_shard(tree), "grown_shard")
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
