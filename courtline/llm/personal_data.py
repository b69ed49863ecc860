"""Finding personal data in texts: by fixed forms, and by the words that introduce such data in the corpus.

What the fixed forms find are seeds. The two words before a seed are a pattern. Patterns and the identifiers that
follow them make a graph, on which Spark scores both in turns: a pattern is as good as what follows it, an unknown
identifier as good as its best pattern. Identifiers after patterns of high confidence are reported too."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import documents, text_slices, with_arrow_columns, written

ship_with_jobs(__name__)

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
LEAST_CONFIDENCE = 0.8
#: Different seeds, or identifiers as good as them, that must follow a pattern before it counts.
LEAST_SEEDS = 5
ROUNDS = 3

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")
_GROUPS = re.compile(r"""(?<![^ \n\t"'\[{<:=#,;])\(?[0-9]++(?:[ ()./-]{1,3}[0-9]++)+(?=["'.,;:!?()\[\]{}<>|*#$%&=]*+(?:[ \n\t]|\Z))""")
#: Digits of the longest number that groups are joined to; longer rows of numbers are tables or lists.
MOST_DIGITS = 19
_TOKEN_REST = re.compile(r"[^ \n\t]*")
_TOKEN_EDGE = "\"'.,;:!?()[]{}<>|*#$%&="

_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_MENTIONS = T.ArrayType(T.StructType([
    T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("pattern", T.StringType()), T.StructField("identifier", T.StringType())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, found from their @ so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (position of the kind, start, end) in code points, by kind and start."""
    spans = [(0, a, b) for a, b in emails(text)]
    spans += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    spans += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def words_before(text: str, start: int) -> str:
    """The two words before a position, as a pattern: lower case, any digits as 0."""
    reach = 50
    words = text[max(0, start - reach) : start].split()
    while len(words) < 3 and reach < start:  # the first word may be cut
        reach *= 4
        words = text[max(0, start - reach) : start].split()
    return re.sub("[0-9]+", "0", " ".join(words[-2:]).lower())


def grouped_numbers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Numbers written in groups of digits, with blanks, brackets or marks between them, outside the taken spans."""
    i = 0
    for m in _GROUPS.finditer(text):
        start, end = m.span()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if (i == len(taken) or taken[i][0] >= end) and sum(map(str.isdigit, m[0])) <= MOST_DIGITS:
            yield start + (m[0][0] == "(" and ")" not in m[0]), end


def mentions(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int | None, int, int, str, str]]:
    """Seeds, and other numbers in groups and tokens with a digit or an @ (kind null), each with the pattern before it."""
    for kind, start, end in spans:
        yield kind, start, end, words_before(text, start), text[start:end]
    taken = sorted((a, b) for _, a, b in spans)
    numbers = grouped_numbers(text, taken)
    number = next(numbers, None)
    at, i = 0, 0
    while sign := _SIGNS.search(text, at):
        while number and number[1] <= sign.start():
            number = next(numbers, None)
        if number and number[0] <= sign.start():
            start, end = number
            at = end
        else:
            start = max(at, 1 + max(text.rfind(c, at, sign.start()) for c in " \n\t"))
            at = end = _TOKEN_REST.match(text, sign.start()).end()
            while start < end and text[start] in _TOKEN_EDGE:
                start += 1
            while end > start and text[end - 1] in _TOKEN_EDGE:
                end -= 1
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if (i == len(taken) or taken[i][0] >= end) and end - start >= 5:
            yield None, start, end, words_before(text, start), text[start:end]


def with_mentions(docs: DataFrame) -> DataFrame:
    """Put `known` (spans of the fixed forms) and `mentions` in the place of the text."""
    def compute(column: pa.Array) -> Iterator[list[list]]:
        for texts in text_slices(column):
            known = [fixed_forms(t) if _SIGNS.search(t) else [] for t in texts]
            yield [known, [list(mentions(t, k)) if _SIGNS.search(t) else [] for t, k in zip(texts, known)]]

    return with_arrow_columns(docs, "text", {"known": _SPANS, "mentions": _MENTIONS}, compute, keep=False)


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Patterns and the kind that they introduce, learnt from rows (kind or null, pattern, identifier).

    A pattern's confidence in a kind is the mean score of the identifiers after it. Seeds score 1 for their kind;
    others get the confidence of their best pattern. A pattern needs LEAST_SEEDS different identifiers of the kind that are
    seeds or have reached LEAST_CONFIDENCE by then, so what one pattern reveals can lead to the next.
    """
    edges = written(found.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind")), "pattern-graph")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    seeds = edges.where("kind IS NOT NULL")
    known = seeds.select("pattern", "kind", F.lit(1.0).alias("score"))
    scores = known
    for _ in range(ROUNDS):
        confidence = written(
            scores.groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count_if(F.col("score") >= LEAST_CONFIDENCE).alias("sure"))
            .where(F.col("sure") >= LEAST_SEEDS).join(sizes, "pattern").select("pattern", F.col("kind").alias("likely"), (F.col("sum") / F.col("size")).alias("confidence")), "pattern-scores")
        unknown = edges.where("kind IS NULL")
        best = unknown.join(confidence, "pattern").groupBy("identifier", "likely").agg(F.max("confidence").alias("score"))
        scores = known.unionByName(unknown.join(best, "identifier").select("pattern", F.col("likely").alias("kind"), "score"))
    best = confidence.where(F.col("confidence") >= LEAST_CONFIDENCE).groupBy("pattern").agg(F.max(F.struct("confidence", "likely")).alias("best"))
    return best.select("pattern", F.col("best.likely").alias("likely"))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Put `known` and `learnt` in the place of the text: arrays of spans (kind, start, end), by kind and start.

    `known` has what the fixed forms find, `learnt` what patterns add. All other columns and rows stay, repeated ones
    too. Null and empty texts have no spans.
    """
    scanned = written(with_mentions(docs).withColumn("\0row", F.monotonically_increasing_id()), "mentions")
    found = scanned.select("\0row", F.inline("mentions"))
    added = found.where("kind IS NULL").join(trusted_patterns(found.drop("\0row")), "pattern").groupBy("\0row").agg(
        F.array_sort(F.collect_list(F.struct(F.col("likely").alias("kind"), "start", "end"))).alias("learnt"))
    joined = scanned.drop("mentions", "learnt").join(added, "\0row", "left").drop("\0row")
    return joined.withColumn("learnt", F.coalesce("learnt", F.array().cast(_SPANS)))


def listed(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.get(F.lit(list(KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data of fixed forms by kind, a digest of their spans, and all spans."""
    found = with_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)], F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "learnt"))).alias("spans"))
