"""Secrets in texts, with weak candidates confirmed by the parts that belong with them.

Some strings are secrets by their form: values assigned to a password or token, access key
ids, long hexadecimal strings. Others mean little alone: a random-looking string, an account
name, an address of a service. Those are reported only where complementary parts of one
credential stand together, found by a join of the candidates' surroundings with the other
parts. Everything here is SQL expressions, so texts stay within Spark's own executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.operators.joins import checked_broadcast
from aeromarket.sources.storage import materialize

#: Patterns by kind, in the order in which spans that start together are listed.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
WEAK = {
    "account": r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "endpoint": r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.:-]*://[^\s"'<>]{4,}""",
    "key": r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/=])",
}
KINDS = [*STRONG, *WEAK]
#: What part of a credential a kind is: who asks, what proves it, and where.
PARTS = {"assign": "proof", "access": "who", "hex": "proof", "account": "who", "endpoint": "where", "key": "proof"}
#: Least length of an assigned value, and characters within which parts belong together.
LEAST_VALUE, SCOPE = 12, 200

SPANS = "array<struct<first:int,rank:int,last:int,kind:string>>"
#: Items folded at a time; even, as pieces outside and inside a match take turns.
SLICE = 256

MARK, STAND_IN = "\x01", "\x02"


def folded(items: Column, fold: Callable[[Column, Column], Column], start: Column) -> Column:
    """Fold an array by slices of SLICE items: ``fold(state, slice)`` gives the next state.

    A list that grows by one item at a time is copied as often, which takes the square of its
    length. This way only a slice's own list is.
    """

    def cut(whole: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / SLICE).cast("int"))
        return F.when(F.size(whole) > 0, F.transform(places, lambda i: F.slice(whole, i * SLICE + 1, SLICE))).otherwise(F.array())

    return F.aggregate(once(items, cut), start, fold)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, kind: str) -> Column:
    """Places of a kind's pattern: array of (first, rank, last, kind), in code points, last exclusive.

    Matches are put between marks and the text is cut there, so every second piece is a match
    and the pieces' lengths give its place.
    """
    pattern = (STRONG | WEAK)[kind]
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(STAND_IN)), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    pieces = F.when(F.contains(marked, F.lit(MARK)), F.split(marked, MARK)).otherwise(F.array().cast("array<string>"))
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        valid = state["inside"]
        if kind == "assign":
            valid = valid & (F.length(F.regexp_extract(piece, pattern, 1)) >= LEAST_VALUE)
        span = F.struct(state["at"].alias("first"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("last"), F.lit(kind).alias("kind"))
        found = F.when(valid, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    def fold(state: Column, some: Column) -> Column:
        # A slice has an even number of pieces, so each begins outside a match.
        own = F.aggregate(some, F.struct(state["at"].alias("at"), F.lit(False).alias("inside"), none.alias("found")), step)
        return once(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["found"], F.array(o["found"])).alias("found")))

    return F.flatten(folded(pieces, fold, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found")))["found"])


def listed(found: Column) -> Column:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def linked_candidates(parts: DataFrame) -> DataFrame:
    """Per row of ``parts``: the weak spans that stand with the other parts of a credential.

    A proof counts with someone it could prove within SCOPE characters, an account with a
    proof, and an address with both. Surroundings are joined by blocks of SCOPE characters,
    which hold few parts, however many a text has.
    """
    part = reduce(lambda c, k: c.when(F.col("s.kind") == k, PARTS[k]), KINDS[1:], F.when(F.col("s.kind") == KINDS[0], PARTS[KINDS[0]]))
    single = (
        parts.where(F.size("weak") > 0)
        .select("row", F.explode(F.concat("strong", "weak")).alias("s"))
        .select("row", "s", part.alias("part"))
    )
    weak = single.where(F.col("s.kind").isin(list(WEAK))).select(
        "row", "s", "part", F.explode(F.sequence(F.expr(f"(s.first - {SCOPE}) div {SCOPE}"), F.expr(f"(s.last + {SCOPE}) div {SCOPE}"))).alias("block")
    )
    others = single.select("row", F.expr(f"s.first div {SCOPE}").alias("block"), F.col("s").alias("o"), F.col("part").alias("with"))
    close = (F.col("o.first") <= F.col("s.last") + SCOPE) & (F.col("o.last") >= F.col("s.first") - SCOPE)
    apart = (F.col("o.first") >= F.col("s.last")) | (F.col("o.last") <= F.col("s.first"))
    met = weak.join(others, ["row", "block"]).where(close & apart & (F.col("part") != F.col("with")))
    seen = met.groupBy("row", "s", "part").agg(F.max(F.col("with") == "who").alias("who"), F.max(F.col("with") == "proof").alias("proof"))
    complete = F.when(F.col("part") == "proof", F.col("who")).when(F.col("part") == "who", F.col("proof")).otherwise(F.col("who") & F.col("proof"))
    return seen.where(complete).groupBy("row").agg(F.collect_list("s").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_hash, n_assign, n_access, n_hex, and the spans in strong and linked.

    linked are the weak candidates that other parts confirm and no strong span covers.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *(spans(text, k).alias(k) for k in STRONG), F.concat(*(spans(text, k) for k in WEAK)).alias("candidates")
    )
    parts = found.select("doc_id", "text_hash", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in STRONG), F.concat(*STRONG).alias("strong"), "candidates")
    uncovered = F.filter("candidates", lambda w: ~F.exists("strong", lambda s: (s["first"] <= w["first"]) & (s["last"] >= w["last"])))
    parts = materialize(parts.withColumn("weak", uncovered).drop("candidates").withColumn("row", F.monotonically_increasing_id()), "credential-parts")
    every = parts.join(linked_candidates(parts), "row", "left").drop("row", "weak")
    return every.withColumn("linked", F.coalesce("linked", F.array().cast(every.schema["strong"].dataType)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_linked.

    base_sha256 is the hash of the listed spans of those three kinds, spans lists these and the
    n_linked weak candidates that other parts confirm. Places are code points, and ends are
    exclusive. A null text counts as empty, whose spans are ''. Every row gets a row, also rows
    that repeat a doc_id.
    """
    return find_secrets(docs).select(
        "doc_id", *(f"n_{k}" for k in STRONG), F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
        listed(F.concat("strong", "linked")).alias("spans"), F.size("linked").alias("n_linked"),
    )


def masked(text: Column, found: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of the spans; those that overlap get one."""
    none = F.array().cast("array<string>")

    def fold(state: Column, some: Column) -> Column:
        # To find a place in a text takes as long as what lies before it, so a slice has a text of its own.
        end = F.greatest(state["at"], F.array_max(F.transform(some, lambda s: s["last"])))
        return once(F.substring(text, state["at"] + 1, end - state["at"]), lambda part: replaced(state, some, part, end))

    def replaced(before: Column, some: Column, part: Column, end: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            clear = F.array(F.substring(part, state["at"] - before["at"] + 1, span["first"] - state["at"]), F.lit(mask))
            kept = F.when(span["first"] >= state["at"], F.concat(state["kept"], clear)).otherwise(state["kept"])
            return F.struct(F.greatest(state["at"], span["last"]).alias("at"), kept.alias("kept"))

        own = F.aggregate(some, F.struct(before["at"].alias("at"), none.alias("kept")), step, lambda s: F.array_join(s["kept"], ""))
        return F.struct(end.alias("at"), F.concat(before["kept"], F.array(own)).alias("kept"))

    whole = folded(F.array_sort(found), fold, F.struct(F.lit(0).alias("at"), none.alias("kept")))
    return once(whole, lambda s: F.concat(F.array_join(s["kept"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with all found secrets masked; n_chars, if there, follows."""
    found = find_secrets(docs).select("doc_id", "text_hash", F.concat("strong", "linked").alias("found")).where(F.size("found") > 0)
    found = checked_broadcast(found.dropDuplicates(["doc_id", "text_hash"]))
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    text = F.when(F.col("found").isNull(), F.col("doc.text")).otherwise(masked(F.col("doc.text"), F.col("found"), mask))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("found").isNull(), F.col("doc.n_chars")).otherwise(length)
    return rows.join(found, same, "left").select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
