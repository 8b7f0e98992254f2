"""Quality rules over texts, kept as a ledger: what was measured and which rules failed.

Each rule is evaluated once per document. Its outcome is one bit of ``failures``, so a policy (which rules
reject a document) is a bit mask: policies can change, be compared and be taken apart without reading a
text again. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.inputs import documents, stored, texts
from meadowlark.operators.windows import evaluate_once

#: Rules by bit: name, and when a document fails. A rule keeps its bit for good; new ones are added behind.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("capitals", "2 * n_capitals > word_chars"),
)
#: Which rules reject a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
_SPACE = " \t\n\x0b\f\r"
#: Bytes up to which a text is measured in one piece. The words of a longer one are rows, spread over the tasks.
WHOLE_BYTES = 1 << 20
#: Words or lines of a long text that are split at a time, at least two.
PART = 1 << 15


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _removed(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _repeated_places(grams: Column) -> Column:
    """Places of the sorted three-word windows that equal a neighbour."""
    pairs = F.zip_with(grams, F.slice(grams, F.lit(2), F.size(grams)), lambda a, b: F.when(
        (a["h"] == b["h"]) & (a["a"] == b["a"]) & (a["b"] == b["b"]) & (a["c"] == b["c"]), F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _plain_measures(text: Column) -> list[Column]:
    """The measures that need no list of words."""
    return [F.length(_removed(text, _SPACE)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_removed(text, "#*$%&|<>"))).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals")]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")


def _lines(text: Column) -> Column:
    """Lines with a word."""
    return F.filter(F.split(text, "\n"), lambda x: _removed(x, _SPACE) != "")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``MEASURES`` for every row of ``docs``; a null text has no words."""
    rows, size = texts(docs), F.octet_length("text")
    whole = _measured_whole(rows.where(size <= WHOLE_BYTES))
    # Stored with a number, which tells repeated rows apart however often a task is repeated.
    long = stored(rows.where(size > WHOLE_BYTES).withColumn("row_no", F.monotonically_increasing_id()))
    return whole if long.isEmpty() else whole.union(_measured_in_parts(long))


def _measured_in_parts(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``MEASURES`` of long texts (``row_no``, ``doc_id``, ``text``)."""
    # Possessive patterns take exactly PART words or lines at a time, but for the last, and never go back.
    word = f"(?:[^{_SPACE}]++[{_SPACE}]*+)"
    parts = evaluate_once(rows.select("row_no", F.regexp_extract_all(
        "text", F.lit(f"{word}{{1,{PART}}}+"), F.lit(0)).alias("parts")))
    # Windows that start in a part end at most two words into the next.
    reached = F.zip_with("parts", F.slice("parts", F.lit(2), F.size("parts")), lambda part, after: F.concat(
        part, F.coalesce(F.regexp_extract(after, f"^{word}{{1,2}}+", 0), F.lit(""))))
    split = evaluate_once(parts.select("row_no", F.posexplode(reached).alias("part", "text")).select(
        "row_no", "part", _words(F.col("text")).alias("words")))
    words = F.col("words")
    grams = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                        lambda w, i: F.concat_ws(" ", w, words[i + 1], words[i + 2]))
    windows = split.select("row_no", "part", F.posexplode(grams).alias("i", "gram")).select(
        "row_no", "gram", (F.col("part").cast("long") * PART + F.col("i")).alias("place"))
    repeated = windows.groupBy("row_no", "gram").agg(
        F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    covered = windows.join(repeated, ["row_no", "gram"], "left_semi").select(
        "row_no", F.explode(F.expr("sequence(place, place + 2)")).alias("place")).distinct()

    lines = rows.select("row_no", F.explode(F.regexp_extract_all(
        "text", F.lit(f"(?:[^\n]*+\n|[^\n]++){{1,{PART}}}+"), F.lit(0))).alias("part")).select(
        "row_no", F.explode(_lines(F.col("part"))).alias("line")).groupBy("row_no", "line").count()
    counts = [
        split.groupBy("row_no").agg(F.sum(F.least(F.size("words"), F.lit(PART))).alias("n_words")),
        covered.groupBy("row_no").agg(F.count("*").alias("n_repeat_words")),
        lines.groupBy("row_no").agg(F.sum("count").alias("n_lines"), F.sum(F.col("count") - 1).alias("n_dup_lines"))]
    found = rows.select("row_no", "doc_id", *_plain_measures(F.col("text")))
    for count in counts:
        found = found.join(count, "row_no", "left")
    return found.na.fill(0, list(MEASURES)).select("doc_id", *MEASURES)


def _measured_whole(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``MEASURES`` of texts (``doc_id``, ``text``), each in one piece."""
    text, words, grams, places = (F.col(c) for c in ("text", "words", "grams", "places"))
    # Functions over array elements read other elements of ``words``, ``grams`` and ``places``: each array has to
    # be there already, or it would be computed anew for every element.
    counted = evaluate_once(rows.select(
        "doc_id", _words(text).alias("words"), _lines(text).alias("lines"), *_plain_measures(text)))
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("h"), w.alias("a"),
                              words[i + 1].alias("b"), words[i + 2].alias("c"), i.alias("i")))
    others = ["doc_id", "word_chars", "n_symbols", "n_capitals"]
    sized = evaluate_once(counted.select(
        *others, F.size(words).cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("grams")))
    others += ["n_words", "n_lines", "n_dup_lines"]
    placed = evaluate_once(sized.select(*others, _repeated_places(grams).alias("places")))
    # A window covers three words, or those up to the next repeated window.
    covered = F.zip_with(places, F.slice(places, F.lit(2), F.size(places)),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return placed.select(*others, F.aggregate(
        covered, F.lit(0).cast("long"), lambda s, n: s + n).alias("n_repeat_words")).select("doc_id", *MEASURES)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``MEASURES`` and ``failures`` (a bit for each failed rule) for every row of ``docs``.

    A null or empty text has no words and fails ``few_words``. Texts may be of any length. Repeated rows each get their row; other
    columns are ignored; no rows give no rows.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    return measured(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a row of a ledger passes ``policy``."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def good_texts(docs: DataFrame, policy: str) -> DataFrame:
    """Rows of ``docs`` whose own text passes ``policy``, whatever their ``doc_id``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    return ledger(rows).where(passes(policy)).select("doc_id.*")


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does over a ledger: ``rule, failed, failed_alone``.

    ``failed_alone`` documents would be kept without that rule. Documents are first counted by their
    failure bits, of which there are at most ``2 ** len(RULES)`` combinations.
    """
    mask = policy_mask(policy)
    combos = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]))
    each = combos.select("bits", "n", rules.alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of the documents table, with the verdict of the current policy."""
    return ledger(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
