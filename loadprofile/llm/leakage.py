"""Find benchmark passages inside training documents with a prefix-filtered set join.

Each benchmark item is cut into windows of ten consecutive words (a shorter item is one window).  A document can hold
a window only if it holds the window's rarest word, so only that word, the window's necessary prefix token, is looked
up among the documents' words.  Where it occurs, the word's offset in the window gives the one place at which the
window can start; candidates that would stick out of the document fall away, and the rest are compared word by word.

Everything runs as Spark expressions and joins; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.common import documents, without
from loadprofile.session import reliable_checkpoint

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
# Tables of benchmark words up to this many rows are broadcast; longer ones are joined by shuffling.
MAX_BROADCAST_ROWS = 500_000


def words(text: str | Column) -> Column:
    """The text's words, A to Z in lower case; NULL has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), BREAKS), "")


def ascii_lower(column: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _small(df: DataFrame) -> DataFrame:
    """``df``, saved, and marked for broadcast if it is short enough."""
    df = reliable_checkpoint(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, window): every distinct window of each item, as an array of words in lower case."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    return (items.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW))).alias("window")).distinct())


def prefix_tokens(windows: DataFrame, positions: DataFrame) -> DataFrame:
    """(token, offset, window): for each distinct window its word that is rarest in ``positions``, and where it stands."""
    windows = windows.select("window").distinct()
    vocabulary = _small(windows.select(F.explode("window").alias("token")).distinct())
    counts = _small(positions.join(vocabulary, "token").groupBy("token").count())
    placed = windows.select("window", F.posexplode("window").alias("offset", "token"))
    return (placed.join(counts, "token", "left")
            .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token", "offset")).alias("rarest"))
            .where("rarest.n > 0").select("rarest.token", "rarest.offset", "window"))


def hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, places, windows) of documents that hold benchmark windows.

    ``places`` are the start and length of each occurrence, ``windows`` the distinct windows found.  ``docs`` has
    ``doc_id`` (unique) and ``text``; ``items`` has ``item_id`` and ``text``.  Texts and items without words match
    nothing; repeated items and rows of other columns change nothing.
    """
    positions = docs.select("doc_id", F.posexplode(F.split(ascii_lower(F.col("text")), BREAKS)).alias("at", "token"))
    # A text that opens with a break has an empty first word, which shifts the positions by one.
    shift = F.col("text").rlike(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]").cast("int")
    tokens = _small(prefix_tokens(item_windows(items), positions.select("token")))
    candidates = (positions.join(tokens, "token").select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "window")
                  .where("start >= 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "window")).alias("found")))
    fits = lambda c: F.slice("w", c["start"] - F.col("shift") + 1, F.size(c["window"])) == c["window"]
    # Saved here, because a later filter would otherwise move down and split the text again for every candidate.
    found = reliable_checkpoint(
        docs.select("doc_id", "text").join(candidates, "doc_id")
        .select("doc_id", words("text").alias("w"), shift.alias("shift"), "found")
        .select("doc_id", F.filter("found", lambda c: (c["start"] >= F.col("shift")) & (
            c["start"] - F.col("shift") + F.size(c["window"]) <= F.size("w")) & fits(c)).alias("found")))
    return found.where(F.size("found") > 0).select(
        "doc_id", F.array_sort(F.array_distinct(F.transform("found", lambda c: F.struct(
            c["start"].alias("start"), F.size(c["window"]).alias("length"))))).alias("places"),
        F.array_distinct(F.col("found.window")).alias("windows"))


def covered(places: str) -> Column:
    """Words inside the union of ``places``, which are sorted by start."""
    ends = F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, p: F.struct(
        F.greatest(a["end"], p["start"] + p["length"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), p["start"] + p["length"] - F.greatest(a["end"], p["start"]))).alias("n")))
    return ends["n"]


def leakage(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and which items those windows belong to."""
    docs = docs.select("doc_id", "text")
    found = reliable_checkpoint(hits(docs, items))
    owners = (found.select("doc_id", F.explode("windows").alias("window")).join(_small(item_windows(items)), "window")
              .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    counts = found.select("doc_id", covered("places").cast("long").alias("n_hit")).join(owners, "doc_id")
    nothing = F.array().cast("array<string>")
    return docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words")).join(counts, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with the columns they came with."""
    return without(docs, hits(docs, items))


def leakage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, number and digest of the items found, and a verdict."""
    return leakage(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
