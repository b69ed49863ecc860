"""Finding secrets in texts: by their known forms, and by how random their characters are.

Two Markov models over neighbouring characters are counted on the corpus itself: one on the values that the known
forms find, one on ordinary long words. A token that the first explains far better than the second is reported
too. Everything is a column expression; only the table of log-likelihood ratios, whose size the alphabet bounds,
is read back and put into the plan."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.frames import documents, text_of

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Kinds with fixed forms, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_TOKEN = "[A-Za-z0-9+/_=-]"
#: Tokens that the models judge: of 16 characters or more, letters and digits among them.
MIXED_TOKEN = f"(?<!{_TOKEN})(?={_TOKEN}*[0-9])(?={_TOKEN}*[A-Za-z]){_TOKEN}{{16,}}"
#: Ordinary identifiers to learn from: long words without digits.
WORD = "(?<![A-Za-z0-9_+/=-])[A-Za-z_]{12,}(?![A-Za-z0-9_+/=-])"
#: Log odds from which a token counts as a secret.
LEAST_LOG_ODDS = 7.0


def found(text: Column, pattern: str, kind: str) -> Column:
    """Array of structs (start, rank, kind, end, value) of the pattern's matches from the left, in code points."""
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS)
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(
        F.filter(parts, lambda p: p["hit"].isNotNull()), state, add, lambda s: s["spans"])).otherwise(empty)


def fixed_forms(text: Column) -> Column:
    """Spans of the known forms. An assigned value has 8 characters or more; a shorter one is not looked into."""
    assigned = F.filter(found(text, ASSIGNMENT, "assign"), lambda s: F.length(F.regexp_extract(s["value"], f"^{ASSIGNMENT}$", 2)) >= 8)
    return F.concat(assigned, found(text, ACCESS_KEY, "access"), found(text, HEX, "hex"))


def _pairs(token: Column) -> Column:
    """Neighbouring characters of a token, as positions in a table with a row and a column for each character."""
    places = F.transform(F.split(F.lower(token), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.transform(
        F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.get(places, i - 1) * (len(ALPHABET) + 1) + F.get(places, i))


def log_odds_table(samples: DataFrame) -> list[float]:
    """Learn from rows (token string, random boolean) how much likelier each pair of characters is in a random token.

    Both models give the chance of a character after the one before it, with one count added for each character.
    Tokens need two characters or more; others and nulls teach nothing. Without samples all ratios are 0.
    """
    size = len(ALPHABET) + 1
    pairs = samples.where(F.length("token") >= 2).select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = {True: [1.0] * size * size, False: [1.0] * size * size}
    for random, pair, n in pairs.where("random IS NOT NULL").groupBy("random", "pair").count().collect():  # 2 * size^2 rows at most
        counts[random][pair] += n
    rows = {k: [sum(c[i * size:(i + 1) * size]) for i in range(size)] for k, c in counts.items()}
    chance = lambda k, i: counts[k][i] / rows[k][i // size]
    return [math.log(chance(True, i) / chance(False, i)) for i in range(size * size)]


def random_tokens(text: Column, table: list[float]) -> Column:
    """Spans of mixed tokens whose log odds of being random reach LEAST_LOG_ODDS."""
    ratios = F.lit(table)
    odds = lambda token: F.aggregate(_pairs(token), F.lit(0.0), lambda acc, pair: acc + F.get(ratios, pair))
    return F.filter(found(text, MIXED_TOKEN, "random"), lambda s: odds(s["value"]) >= LEAST_LOG_ODDS)


def training_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples labelled by the known forms: the values they find (random), and long ordinary words (not random)."""
    value = text_of(text)
    secrets = F.concat(F.regexp_extract_all(value, F.lit(ASSIGNMENT), F.lit(2)), F.regexp_extract_all(value, F.lit(HEX), F.lit(0)))
    label = lambda tokens, random: F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(random).alias("random")))
    return docs.select(F.inline(F.concat(
        label(F.filter(secrets, lambda t: F.length(t) >= 8), True), label(F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), False))))


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `known_secrets` and `random_secrets`, arrays of spans with start, end, kind and value, by start.

    A null text has no spans. Random tokens inside a known secret aren't listed again. Every row is scanned apart
    from the others, so repeated rows get the same spans. Columns named like the new ones are replaced.
    """
    table = log_odds_table(training_tokens(docs, text))
    value = text_of(text)
    scanned = docs.withColumn("known_secrets", F.array_sort(fixed_forms(value))).withColumn("random_secrets", random_tokens(value, table))
    apart = lambda s: ~F.exists("known_secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return scanned.withColumn("random_secrets", F.filter("random_secrets", apart))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: known secrets by kind, a digest of their spans, and all spans."""
    known = F.col("known_secrets")
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(known, "random_secrets"))).alias("spans"),
    )
