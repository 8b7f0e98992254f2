"""Personal data in texts: where it stands, how sure that is, and texts with it masked.

Regular expressions propose spans. What has a checksum or a range must keep it: Luhn for card numbers,
mod-97 for bank accounts, 255 for address parts, a number of digits for phones. Context words shortly
before a span raise its score; kinds that look like ordinary numbers or codes need them.

Everything is a Spark expression, evaluated where the text lies; no text is moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.inputs import documents, texts
from meadowlark.operators.windows import evaluate_once

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive quantifiers and a start at the border of a run give the same matches as plain ones, in
#: linear time and without recursion on very long runs. ``\\G`` also allows a start where a match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "credential": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|[0-9A-Fa-f]{16,64}+)(?![A-Za-z0-9])",
}
#: The kinds whose every confirmed match is reported, whatever its score.
BASE_KINDS = ("email", "ip", "card", "phone")
#: The score of a confirmed match without context. The least score for kinds beyond the base.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.6, "iban": 0.9, "national_id": 0.3, "credential": 0.3}
LEAST_SCORE = 0.6
CONTEXT_SCORE = 0.4
CONTEXT = {
    "email": "mail|contact|write", "ip": "address|host|server|ip", "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank", "national_id": "ssn|social security|tax",
    "credential": r"password|passwd|token|secret|api[_-]?key|akia",
}
#: Code points before a span, and its own first ones, in which a context word counts.
CONTEXT_BEFORE, CONTEXT_WITHIN = 40, 4


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _chars(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def luhn(digits: Column) -> Column:
    """Whether a text of at least one digit passes the Luhn checksum."""
    doubled = F.transform(_chars(F.reverse(digits)), lambda d, i: F.when(
        i % 2 == 1, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda s, d: s + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number in capitals, without spaces, passes the ISO 7064 mod 97-10 check."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    values = F.transform(_chars(turned), lambda c: F.conv(c, 36, 10).cast("long"))
    return F.aggregate(values, F.lit(0).cast("long"),
                       lambda s, v: F.when(v > 9, s * 100 + v).otherwise(s * 10 + v) % 97) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    n = F.length(_digits(hit))
    return {
        "ip": F.forall(F.split(hit, r"\."), lambda p: p.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        "card": F.when(n.between(16, 19), luhn(_digits(hit))).otherwise(False),
        "phone": n.between(8, 15),
        "iban": mod97(F.replace(hit, F.lit(" "), F.lit(""))),
    }.get(kind, F.lit(True))


def _running(values: Column, combined: Callable[[Column, Column], Column]) -> Column:
    """An array's values combined up to each element, in as many passes as its length has binary digits."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def next_pass(sums: Column, k: Column) -> Column:
        shifted = F.concat(F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), k).cast("int")), sums)
        return F.slice(F.zip_with(sums, shifted, combined), F.lit(1), F.size(sums))

    return F.aggregate(passes, values, next_pass)


def _spans(kind: str) -> Column:
    """Confirmed spans of ``kind`` in ``text``: its matches are what ``split`` by the pattern leaves out."""
    hits, gaps = F.col(f"{kind}_hits"), F.col(f"{kind}_gaps")
    widths = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda h, g: (F.length(h) + F.length(g)).cast("long"))
    ends = _running(widths, lambda a, b: a + b)
    found = F.filter(F.zip_with(hits, ends, lambda h, e: F.struct(
        h.alias("hit"), (e - F.length(h)).alias("start"), e.alias("end"))),
        lambda s: _confirmed(kind, s["hit"]))

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_BEFORE, F.lit(0))
        near = F.substring(F.col("text"), (first + 1).cast("int"),
                           (s["start"] - first + CONTEXT_WITHIN).cast("int"))
        score = F.lit(SCORES[kind]) + F.when(F.lower(near).rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    spans = F.transform(found, scored)
    if kind not in BASE_KINDS:
        spans = F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(F.size(hits) > 0, spans).otherwise(F.array().cast(SPANS))


def _with_spans(rows: DataFrame) -> DataFrame:
    """``rows`` (``row``, and a ``text`` that is not null) with their ``spans``."""
    text, none = F.col("text"), F.array().cast("array<string>")
    # Most texts lack the one character that a kind needs, and skip its pattern.
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    digits = rows.select("row", "text", text.rlike("[0-9]").alias("digits"))
    found = digits.select("row", "text", *[
        F.when(needs.get(k, F.col("digits")), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none)
        .alias(f"{k}_hits") for k, p in PATTERNS.items()])
    split = evaluate_once(found).select("*", *[
        F.when(F.size(f"{k}_hits") > 0, F.split(text, p)).otherwise(none).alias(f"{k}_gaps") for k, p in PATTERNS.items()])
    return evaluate_once(split).select("row", "text", F.concat(*[_spans(k) for k in PATTERNS]).alias("spans"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` holds structs of ``kind, start, end, score``, by kind in the order of ``PATTERNS`` and then by
    place; ends are exclusive and count code points. A null text is read as empty and has no spans;
    repeated rows each get their row; other columns are ignored; no rows give no rows.
    """
    rows = texts(docs).select(F.col("doc_id").alias("row"), "text")
    return _with_spans(rows).select(F.col("row").alias("doc_id"), "spans")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Of spans that overlap, the one that begins first is named and the whole stretch is masked. Rows keep
    their number and columns; a null text stays null. ``n_chars``, if there, follows the new text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    text, spans, ends = F.col("text"), F.col("spans"), F.col("ends")
    ordered = evaluate_once(_with_spans(rows).select("row", "text", F.sort_array(F.transform(
        spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("spans")))
    closed = ordered.select("row", "text", "spans", F.when(F.size(spans) > 0, F.concat(
        F.array(F.lit(0).cast("long")), _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)))).alias("ends"))

    def shown(span: Column, i: Column) -> Column:
        """The text between the spans before this one and it, and its mark; nothing if it lies within them."""
        before = F.substring(text, (ends[i] + 1).cast("int"), (span["start"] - ends[i]).cast("int"))
        mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when((span["start"] >= ends[i]), F.concat(before, mark)).otherwise("")

    rest = F.substring(text, (F.element_at(ends, -1) + 1).cast("int"), F.length(text))
    new = F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, shown), ""), rest)).otherwise(F.col("row.text"))
    done = evaluate_once(closed).select("row", new.alias("new"))
    changed = {"text": F.col("new"), "n_chars": F.length("new").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return done.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in the documents table."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return personal_data(documents(spark, tables_dir)).select(
        "doc_id",
        *[_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))
