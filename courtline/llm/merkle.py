"""Document fingerprints as Merkle trees: text, sections (parted by an empty line), paragraphs (lines), pieces.

A fingerprint has a hash per node. Equal roots mean equal texts; where roots differ, the differing branches lead
to the edited section, paragraph and piece. Everything here is a column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.frames import documents, text_of

#: Code points in a piece, the smallest part whose change the tree can place.
PIECE_CHARS = 32


def with_tree(df: DataFrame, text: str = "text", into: str = "tree") -> DataFrame:
    """Add the text's tree, replacing a column of that name; a null text counts as empty.

    The struct has `root` (hex), and in reading order `sections` and `paragraphs` (64-bit hashes) and `pieces`
    (32-bit hashes). Up to the paragraphs each node hashes its children with SHA-256, and an empty text has one
    empty section with one empty paragraph. Equal texts have equal trees.
    """
    value, nodes = text_of(text), "\0nodes"
    df = df.withColumn(nodes, F.transform(
        F.split(value, "\n\n"), lambda s: F.transform(F.split(s, "\n"), lambda p: F.sha2(p, 256))))
    sections = F.transform(F.col(nodes), lambda paragraphs: F.sha2(F.array_join(paragraphs, "/"), 256))
    pieces = F.regexp_extract_all(value, F.lit(f"[^\n]{{1,{PIECE_CHARS}}}"), F.lit(0))
    return df.withColumn(into, F.struct(
        F.sha2(F.array_join(sections, "/"), 256).alias("root"),
        F.transform(sections, lambda s: F.xxhash64(s)).alias("sections"),
        F.transform(F.flatten(nodes), lambda p: F.xxhash64(p)).alias("paragraphs"),
        F.transform(pieces, lambda p: F.hash(p)).alias("pieces"),
    )).drop(nodes)


def fingerprint(tree: Column) -> Column:
    """The tree as text: root, then the pieces."""
    return F.concat_ws(":", tree["root"], F.array_join(F.transform(tree["pieces"], lambda p: F.lpad(F.hex(p.bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger tree's different pieces that the other has too: 1 for equal texts."""
    larger = F.greatest(F.size(F.array_distinct(a["pieces"])), F.size(F.array_distinct(b["pieces"])))
    shared = F.size(F.array_intersect(a["pieces"], b["pieces"]))
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.coalesce(F.try_divide(shared, larger), F.lit(0.0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0) of the paragraphs of `a` that `b` lacks; none if the roots are equal."""
    differing = F.filter(
        F.transform(a["paragraphs"], lambda p, i: F.when(~F.array_contains(b["paragraphs"], p), i)), lambda i: i.isNotNull())
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(differing)


def with_next(df: DataFrame, key: str, carried: list[str], into: str = "next") -> DataFrame:
    """Add a struct of the `carried` columns of the next row by descending key; the last row's next is the first.

    Rows with equal keys follow each other, repeated ones too, and those without a key come last. A lone row is
    its own next. The order is cut at quantiles of the key into stretches that tasks walk apart, four for each
    shuffle partition; only the first row of a stretch is handed to the one before it.
    """
    spark = df.sparkSession
    steps = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    count = 1 << steps
    cuts = df.agg(F.percentile_approx(key, [i / count for i in range(1, count)], 10 * count)).first()[0] or [0]
    bounds = F.array(*[F.lit(c) for c in cuts]) if len(cuts) < 2 else F.lit(list(cuts))
    stretch, digest = "\0stretch", "\0digest"
    k = F.col(f"`{key}`")
    at = F.aggregate(
        F.lit([1 << i for i in reversed(range(steps))]), F.lit(0),
        lambda acc, step: F.when(F.get(bounds, acc + step - 1) <= k, acc + step).otherwise(acc))
    df = df.withColumn(digest, F.xxhash64(*carried))
    df = df.withColumn(stretch, F.when(k.isNull(), -1 - F.pmod(digest, F.lit(count))).otherwise(at))
    # The first row of each stretch, found by key and digest alone, is also put at the end of the stretch before it.
    top = F.struct(k.alias("key"), F.col(digest).alias("digest"))
    tops = df.groupBy(stretch).agg(F.max(top).alias("\0top"))
    before = tops.select("\0top", F.coalesce(
        F.lag(stretch).over(Window.orderBy(F.desc(stretch))), F.min(stretch).over(Window.partitionBy())).alias("\0before"))
    places = F.array_compact(F.array(stretch, "\0before"))
    own = [F.col(f"`{c}`") for c in df.columns if not c.startswith("\0") and c != into]
    placed = df.withColumn("\0top", top).join(F.broadcast(before), "\0top", "left").select(
        *own, digest, F.posexplode(places).alias("\0guest", stretch))
    order = Window.partitionBy(stretch).orderBy("\0guest", F.desc_nulls_last(key), F.desc(digest))
    return placed.withColumn(into, F.lead(F.struct(*carried)).over(order)).where(F.col("\0guest") == 0).select(*own, into)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy, whose second half is the start of the next
    document, and how alike they find it to that copy and to the next document."""
    docs = with_tree(documents(spark, tables_dir).select("doc_id", text_of().alias("text")))
    docs = docs.withColumn("tree", F.struct("tree.root", "tree.pieces"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next.text", half))
    pairs = with_next(docs, "doc_id", ["text", "tree"]).select(
        "doc_id", "tree", F.length("text").cast("long").alias("n_chars"), F.col("next.tree").alias("next_tree"), edited.alias("edited"))
    both = with_tree(pairs, "edited", "edited_tree")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )
