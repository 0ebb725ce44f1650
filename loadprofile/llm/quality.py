"""Quality rules whose limits adapt to each language and source.

A document fails the base rules when it has too few words or repeats too much of itself.  The other limits are not
fixed numbers: mergeable quantile sketches describe how symbols, repeated lines and word lengths are spread within
each language and source, and a document fails when it lies far outside its own group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.common import documents, saved, spare_name
from loadprofile.session import reliable_checkpoint

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
# Measure -> the least distance above its group's upper quartile at which a value can be an outlier.
MARGINS = {"symbol_share": 0.05, "repeated_line_share": 0.5, "word_length": 4.0}
# Groups up to this many are joined by broadcast; a group is one row of three limits.
MAX_BROADCAST_GROUPS = 100_000


def with_measures(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add one struct column ``name`` with the text measures of each document.

    Fields: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.  A NULL text has no words and no
    lines.  Work per document is n log n in its words, without any shuffle.
    """
    words, lines, marks = (spare_name(docs, x) for x in ("_words", "_lines", "_marks"))
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.size(words)
    docs = docs.withColumn(words, F.array_remove(F.split(body, BLANKS), "")).withColumn(
        lines, F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    hashes = F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(F.col(words), i, WINDOW))))
    docs = docs.withColumn(marks, hashes)
    # Few documents repeat a window; only those sort their windows to find which words are covered.
    repeats = F.size(F.array_distinct(marks)) < F.size(marks)
    docs = docs.withColumn(marks, F.when(repeats, F.array_sort(F.transform(
        marks, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.get(marks, a)["h"] == F.get(marks, b)["h"]
    docs = docs.withColumn(marks, F.array_sort(F.transform(F.filter(
        marks, lambda m, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False))),
        lambda m: m["i"])))
    covered = F.aggregate(F.transform(
        marks, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(marks, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda a, x: a + x)
    return docs.withColumn(name, F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))).drop(words, lines, marks)


def fails_base(m: Column) -> Column:
    """Under 20 words, or over 30 % of the words lie in word windows that the text repeats."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _shares(m: Column) -> dict[str, Column]:
    some = lambda part, whole: F.when(whole > 0, part / whole)
    return {"symbol_share": some(m["n_symbols"], m["word_chars"]),
            "repeated_line_share": some(m["n_dup_lines"], m["n_lines"]),
            "word_length": some(m["word_chars"], m["n_words"])}


def adaptive_limits(measured: DataFrame, name: str, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per group, the upper limit of each measure, from KLL sketches merged over all tasks.

    The limit is the upper quartile plus three interquartile ranges, or plus the measure's margin if that is more.
    """
    shares = _shares(F.col(name))
    sketches = measured.groupBy(*[F.col(g).alias(f"group_{g}") for g in groups]).agg(
        *[F.kll_sketch_agg_double(x).alias(k) for k, x in shares.items()])
    quartile = lambda k, q: F.kll_sketch_get_quantile_double(k, F.lit(q))
    return sketches.select(*[f"group_{g}" for g in groups], *[F.when(
        F.kll_sketch_get_n_double(k) > 0,
        quartile(k, 0.75) + F.greatest(F.lit(MARGINS[k]), 3 * (quartile(k, 0.75) - quartile(k, 0.25)))).alias(f"limit_{k}")
        for k in shares])


def with_verdict(measured: DataFrame, name: str, verdict: str, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add the boolean column ``verdict``: the document passes the base rules and its group's limits.

    NULL in a group column is a group of its own.  Every row of ``measured`` is returned once.
    """
    limits = reliable_checkpoint(adaptive_limits(measured, name, groups))
    if limits.count() <= MAX_BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    m, packed = F.col(name), spare_name(measured, "_limits")
    limits = limits.select(*[c for c in limits.columns if c.startswith("group_")],
                           F.struct(*[c for c in limits.columns if c.startswith("limit_")]).alias(packed))
    for g in groups:
        limits = limits.withColumnRenamed(f"group_{g}", spare_name(measured, f"_group_{g}"))
    on = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(spare_name(measured, f"_group_{g}"))) for g in groups])
    inside = reduce(lambda a, b: a & b, [
        F.coalesce(x <= F.col(packed)[f"limit_{k}"], F.lit(True)) for k, x in _shares(m).items()])
    return (measured.join(limits, on, "left").withColumn(verdict, ~fails_base(m) & inside)
            .drop(packed, *[spare_name(measured, f"_group_{g}") for g in groups]))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    m, ok = spare_name(docs, "_measures"), spare_name(docs, "_passes")
    # Saved first: the filter on the verdict would otherwise move down and work out every measure many times per row.
    return with_verdict(saved(with_measures(docs, m), "measured"), m, ok).where(F.col(ok)).select(*docs.columns)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its word, symbol and repetition counts, whether the base rules reject it, and the final verdict."""
    docs = documents(spark, root).select("doc_id", "text", "lang", "source")
    measured = reliable_checkpoint(with_measures(docs, "m").select("doc_id", "lang", "source", "m"))
    return with_verdict(measured, "m", "kept").select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        fails_base(F.col("m")).alias("base_failed"), "kept")
