"""Find and mask personal data with SQL expressions alone.

Patterns propose spans, checks confirm them (Luhn for cards, mod-97 for bank
accounts, value ranges, digit counts), and words nearby raise or lower each
span's score. Everything runs inside Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Possessive quantifiers and run starts keep matching linear in very long texts;
# \G lets a match begin right where the last one ended.
_MAIL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: a cheap test of the text, the pattern, context words, and a base score."""

    name: str
    hint: str
    pattern: str
    context: str
    score: float


KINDS = (
    Kind("email", "@", rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", 0.9),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|server|host|address", 0.7),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11}", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment|pay", 0.7),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", r"[A-Z]{2}[0-9]{2}[\x20A-Z0-9]{11}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", "iban|bank|account|transfer", 0.8),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"\bssn\b|social security", 0.3),
)
BASE_KINDS = ("email", "ip", "card", "phone")
"""Kinds whose confirmed spans always count; others need a score of LEAST_SCORE."""
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of a bank account number, its first four characters moved to the end."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    number = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), lambda rest, c: F.pmod(
        rest * F.when(number(c) > 9, 100).otherwise(10) + number(c), F.lit(97)))


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _in_blocks(items: Column, at: Column, step, none: Column) -> Column:
    """(at, done): a running position over ``items`` and what ``step(at, block)`` returns for each block of them.

    A plain fold that appends to an array copies it for every item. Blocks keep
    the copies short, so that time grows with the number of items.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
    start = F.struct(at.alias("at"), F.array(none).alias("done"))
    return F.aggregate(blocks, start, lambda out, block: _let(step(out["at"], block), lambda found: F.struct(
        found["at"].alias("at"), F.concat(out["done"], F.array(found["done"])).alias("done"))))


def _spans(kind: Kind, order: int, text: Column) -> Column:
    """Confirmed spans of one kind: the parts between matches give their places."""
    between, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.expr("CAST(array() AS array<struct<value:string,start:bigint,near:string>>)")

    def add(done: Column, part: Column) -> Column:
        at, value = done["at"] + F.length(part["between"]), part["found"]
        near = F.concat_ws("\n", F.right(part["between"], F.lit(CONTEXT_CHARS)), F.left(part["next"], F.lit(CONTEXT_CHARS)))
        span = F.struct(value.alias("value"), at.alias("start"), near.alias("near"))
        return F.struct((at + F.coalesce(F.length(value), F.lit(0))).alias("at"),
                        F.when(value.isNotNull(), F.concat(done["done"], F.array(span))).otherwise(done["done"]).alias("done"))

    parts = _let(between, lambda b: F.arrays_zip(b.alias("between"), found.alias("found"), F.slice(b, F.lit(2), F.size(b)).alias("next")))
    placed = F.flatten(_let(parts, lambda p: _in_blocks(p, F.lit(0).cast("long"), lambda at, block: F.aggregate(
        block, F.struct(at.alias("at"), none.alias("done")), add), none))["done"])
    near = lambda s: F.lower(s["near"]).rlike(kind.context)
    scored = F.transform(F.filter(placed, lambda s: _confirmed(kind.name, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("place"), F.lit(kind.name).alias("kind"),
        (s["start"] + F.length(s["value"])).alias("end"),
        (F.lit(kind.score) + F.when(near(s), 0.3).otherwise(0)).alias("score")))
    kept = scored if kind.name in BASE_KINDS else F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.hint), kept)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "pii") -> DataFrame:
    """``docs`` with a column ``into``: all spans by start, then kind, as (start, place, kind, end, score).

    Places count code points from 0, ends are exclusive; matches of one kind do
    not overlap, those of different kinds may. Null and empty texts have no
    spans. A column of that name is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    empty = F.expr("CAST(array() AS array<struct<start:bigint,place:int,kind:string,end:bigint,score:double>>)")
    return docs.withColumn(into, F.array_sort(F.concat(*(F.coalesce(_spans(k, i, text), empty) for i, k in enumerate(KINDS)))))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the one that starts first is named; all of them go.
    """
    text, spans = F.col(f"`{text_col}`"), "masked_spans"
    while spans in docs.columns:
        spans += "_"
    cut = lambda whole, start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))
    none = F.expr("CAST(array() AS array<string>)")

    def mask(at: Column, block: Column) -> Column:
        """Masked text from ``at`` to the block's last end; spans are cut from this short part, not from the whole text."""
        last = F.greatest(at, F.array_max(F.transform(block, lambda s: s["end"])))
        add = lambda part: lambda out, s: F.struct(
            F.greatest(out["at"], s["end"]).alias("at"),
            F.when(s["start"] >= out["at"], F.concat(out["done"], F.array(F.concat(
                cut(part, out["at"] - at, s["start"] - at), F.lit("["), F.upper(s["kind"]), F.lit("]"))))).otherwise(out["done"]).alias("done"))
        return _let(cut(text, at, last), lambda part: F.aggregate(block, F.struct(at.alias("at"), none.alias("done")), add(part)))

    found = find_personal_data(docs, text_col, into=spans)
    masked = _let(_in_blocks(F.col(spans), F.lit(0).cast("long"), mask, none), lambda out: F.concat(
        F.array_join(F.flatten(out["done"]), ""), cut(text, out["at"], F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("pii", lambda s: s["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds and where.

    Shows what has to be masked before a corpus is used or shared.
    """
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *[F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_written(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), _written(F.col("pii")).alias("spans"))
