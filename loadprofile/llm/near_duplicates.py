"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles.  Of 512 hash minima per set, 128 give 32 band keys, and all give
four low bits each: a signature of 2048 bits.  Documents that share a band key are candidates; the number of equal
minima by these bits, corrected for chance, estimates their similarity; what may reach the threshold is compared on full sets.

Documents with equal sets form one class and take part through its smallest id.  Within a band bucket, everyone is first
compared with the bucket's smallest id, which is linear in the bucket.  Only buckets whose members are still in
different components after that are compared across those components.  That is done in blocks, inside tasks: signatures
name the documents with a likely partner, then their texts meet, and only links that join two components leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.common import documents, perhaps_among, saved, text_blocks, without
from loadprofile.llm.components import connected_components
from loadprofile.llm.hashing import STEP, mix, powers, word_hashes
from loadprofile.session import reliable_checkpoint

SHINGLE = 5
THRESHOLD = 0.75
BANDS, BAND_ROWS = 32, 4  # at similarity 0.75, a pair shares no band key once in 190,000 cases
MINIMA = 512
BITS = 4
WORDS = [f"bits{i}" for i in range(MINIMA * BITS // 64)]
# The estimate's standard error at the threshold is 0.021; a pair is ruled out only four of them below.
DOUBT = 0.084
BLOCK = 128  # documents that are compared with another block's at a time
# The same within a band bucket.  Signatures are small, and every further block sends each member once more.
MEETING_BLOCK = 1024
MEMBER = ("meet long, side int, doc_id long, key long, part long, central boolean, n_shingles long, bits array<long>, "
          "bands array<long>")

_random = np.random.default_rng(20240229)
_FACTOR = (_random.integers(0, 2**31, (MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1))
_SHIFT = _random.integers(0, 2**32, (MINIMA, 1), np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words is one shingle, or none if empty."""
    starts, words = word_hashes(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    stop = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(powers(STEP, SHINGLE)):
        shingles += np.where(at + i < stop, padded[i:len(words) + i] * factor, np.uint64(0))
    shingles = mix(shingles)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        one = np.sort(shingles[a:max(b - SHINGLE + 1, min(a + 1, b))])
        sets.append(one[np.concatenate([[True], one[1:] != one[:-1]])] if len(one) else one)
    return sets


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        sets = shingle_sets(data, offsets)
        sizes = np.array([len(s) for s in sets])
        some, at = np.flatnonzero(sizes), np.concatenate([[0], np.cumsum(sizes)])[:-1]
        minima, prints = np.zeros((MINIMA, len(sets)), np.uint32), np.zeros((2, len(sets)), np.uint64)
        if len(some):
            every = np.concatenate(sets)
            short = (every >> np.uint64(32)).astype(np.uint32)
            for k in range(MINIMA):
                minima[k, some] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], at[some])
            prints[0, some] = np.add.reduceat(every, at[some])
            prints[1, some] = np.add.reduceat(mix(every ^ STEP), at[some])
        bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), 1)
        for i in range(BAND_ROWS):
            bands = mix(bands * STEP + minima[i:BANDS * BAND_ROWS:BAND_ROWS])
        bits = np.zeros((len(WORDS), len(sets)), np.uint64)
        for k in range(MINIMA):
            bits[k * BITS // 64] |= (minima[k] & np.uint32(2**BITS - 1)).astype(np.uint64) << np.uint64(k * BITS % 64)
        signed = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64))
        keys = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * len(bands), signed(bands.T.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes.astype(np.int64)), signed(prints[0]), signed(prints[1]), keys, *map(signed, bits)],
            ["doc_id", "n_shingles", "print_a", "print_b", "bands", *WORDS])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, band keys, and the packed low bits of its minima."""
    return docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>" + "".join(f", {w} long" for w in WORDS))


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from two signatures: the share of equal minima, less the sixteenth that agrees by chance."""
    unequal = F.lit(0)
    for word in WORDS:
        x = F.col(f"{a}.{word}").bitwiseXOR(F.col(f"{b}.{word}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        unequal = unequal + F.bit_count(x)
    return _corrected(unequal)


def _corrected(unequal: Column | np.ndarray) -> Column | np.ndarray:
    chance = 2.0**-BITS
    return ((1 - unequal / MINIMA) - chance) / (1 - chance)


def possible(a: str, b: str) -> Column:
    """Whether two signatures allow the threshold: by the sizes of their sets, and by the estimate."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (F.least(*sizes) >= THRESHOLD * F.greatest(*sizes)) & (estimated_similarity(a, b) >= THRESHOLD - DOUBT)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, texts = batch.columns
        row = np.repeat(np.arange(len(texts)), np.diff(np.asarray(texts.offsets))).tolist()
        ids, text = texts.flatten().flatten()
        sets = dict(zip(zip(row, ids.to_pylist()), (
            s for _, data, offsets in text_blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])])) for s in shingle_sets(data, offsets))))
        row = np.repeat(np.arange(len(pairs)), np.diff(np.asarray(pairs.offsets))).tolist()
        first, second = pairs.flatten().flatten()
        keep = [_similar(sets[i, a], sets[i, b]) for i, a, b in zip(row, first.to_pylist(), second.to_pylist())]
        yield pa.RecordBatch.from_arrays([first, second], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    if min(len(x), len(y)) < THRESHOLD * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common > 0 and common >= THRESHOLD * (len(both) - common)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets reach the threshold.

    Documents are dealt into blocks, and the pairs between two blocks are compared together.  So a document with many
    partners travels once per block it has partners in, not once per pair.
    """
    size = pairs.agg(F.count("*").alias("pairs"), F.approx_count_distinct("b").alias("b")).first()
    blocks = size["b"] // BLOCK + 1
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    pairs = pairs.select("a", "b", (block("a") * blocks + block("b")).alias("meet"))
    wanted = pairs.select("meet", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Only texts that have a partner are shuffled, and once, whatever their number.
    texts = (perhaps_among(docs.select("doc_id", "text"), wanted.select("doc_id").distinct()).join(wanted.hint("merge"), "doc_id")
             .groupBy("meet").agg(F.collect_list(F.struct("doc_id", "text")).alias("texts")))
    return (pairs.groupBy("meet").agg(F.collect_list(F.struct("a", "b")).alias("pairs")).join(texts, "meet")
            .select("pairs", "texts").mapInArrow(_compare, "a long, b long"))


def _likely(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    bits = signed.select("doc_id", F.struct("n_shingles", *WORDS).alias("bits"))
    return pairs.join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b").where(possible("x", "y")).select("a", "b")


def _meetings(keys: DataFrame, found: DataFrame, signed: DataFrame) -> DataFrame:
    """Members of the band buckets that hold several components, dealt into meetings of two blocks.

    Everyone outside a bucket's largest component (side 0) meets every member (side 1), so a large component never meets
    itself, and a bucket's rows grow with its members times the blocks of those outside.
    """
    placed = keys.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    mixed = (placed.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts")).where("parts > 1")
             .select("key", F.col("main.part").alias("main"), F.expr(f"n div {MEETING_BLOCK} + 1").alias("blocks"),
                     F.expr(f"(n - main.n) div {MEETING_BLOCK} + 1").alias("outer_blocks")))
    prints = signed.select("doc_id", "n_shingles", F.array(*WORDS).alias("bits"), "bands")
    members = placed.join(mixed, "key").withColumn("central", F.col("part") == F.col("main"))
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outer = members.where("not central").select("*", F.lit(0).alias("side"), block("outer_blocks").alias("x"), every("blocks").alias("y"))
    inner = members.select("*", F.lit(1).alias("side"), every("outer_blocks").alias("x"), block("blocks").alias("y"))
    return (outer.unionByName(inner).withColumn("meet", F.xxhash64("key", "x", "y")).join(prints, "doc_id")
            .select("meet", "side", "doc_id", "key", "part", "central", "n_shingles", "bits", "bands"))


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one meeting at a time, from rows in order of ``meet``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        meet = batch.column(0).to_numpy()
        cuts = np.flatnonzero(meet[1:] != meet[:-1]) + 1
        for first, last in zip([0, *cuts], [*cuts, len(meet)]):
            if held and last > first and held[0].column(0)[0].as_py() != meet[first]:
                yield pa.concat_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.concat_batches(held)


def _likely_partners(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row of side 0 with the rows of side 1 that may be similar to it and of another component, and the estimates.

    A pair with several band keys in common is looked at in the bucket of its first one only.
    """
    side, doc, key, part, central, size = (rows.column(i).to_numpy(zero_copy_only=False) for i in range(1, 7))
    bits, bands = (rows.column(i).flatten().to_numpy().reshape(len(doc), -1) for i in (7, 8))
    bits, inner = bits.view(np.uint64), np.flatnonzero(side == 1)
    for x in np.flatnonzero(side == 0):
        y = inner[(part[inner] != part[x]) & (central[inner] | (doc[inner] > doc[x]))]
        y = y[np.minimum(size[y], size[x]) >= THRESHOLD * np.maximum(size[y], size[x])]
        y = y[bands[x][(bands[y] == bands[x]).argmax(1)] == key[x]]
        unequal = bits[y] ^ bits[x]
        unequal |= unequal >> np.uint64(1)
        unequal |= unequal >> np.uint64(2)
        estimate = _corrected(np.bitwise_count(unequal & np.uint64(0x1111111111111111)).sum(1, np.int64))
        likely = estimate >= THRESHOLD - DOUBT
        if likely.any():
            yield x, y[likely], estimate[likely]


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_meetings(batches):
        found = [np.append(y, x) for x, y, _ in _likely_partners(rows)]
        if found:
            yield rows.take(pa.array(np.unique(np.concatenate(found))))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between components, confirmed on full sets, and no more than it takes to join what belongs together."""
    for rows in _whole_meetings(batches):
        sets = [s for _, data, offsets in text_blocks(iter([rows])) for s in shingle_sets(data, offsets)]
        doc, part = rows.column(2).to_pylist(), rows.column(4).to_pylist()
        root = {p: p for p in part}

        def top(p: int) -> int:
            while root[p] != p:
                root[p] = p = root[root[p]]
            return p

        links = []
        for x, partners, estimates in _likely_partners(rows):
            for y in partners[np.argsort(-estimates)].tolist():
                a, b = top(part[x]), top(part[y])
                if a != b and _similar(sets[x], sets[y]):
                    root[a] = b
                    links.append((doc[x], doc[y]))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])


def _joining(meetings: DataFrame, docs: DataFrame) -> DataFrame:
    """The links that join components whose members meet."""
    in_order = lambda df: df.repartition("meet").sortWithinPartitions("meet")
    likely = reliable_checkpoint(in_order(meetings).mapInArrow(_with_partners, MEMBER))
    texts = perhaps_among(docs.select("doc_id", "text"), likely.select("doc_id").distinct())
    return in_order(likely.join(texts, "doc_id").select(*likely.columns, "text")).mapInArrow(_joined, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; ``component_id`` is the smallest id it is linked with.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``.  Documents without words, NULL texts included, are linked
    with nothing.  Documents with equal sets are always linked.
    """
    signed = saved(signatures(docs), "signatures")
    sets = ["n_shingles", "print_a", "print_b"]
    classes = signed.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("head"))
    heads = signed.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    keys = saved(heads.select("doc_id", F.explode("bands").alias("key")), "band-keys")
    centres = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z").drop("z")
    # Most band keys belong to one document only.  From here on, just the others are read.
    keys = saved(keys.join(centres, "key"), "shared-keys")
    star = reliable_checkpoint(_likely(keys.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct(), signed))
    links = reliable_checkpoint(confirmed(star, docs))
    found = connected_components(links)

    across = reliable_checkpoint(_joining(_meetings(keys.drop("a"), found, signed), docs))
    if not across.isEmpty():
        found = connected_components(links.union(across))

    classes = classes.join(found, F.col("head") == F.col("id"), "left").select(
        *sets, F.coalesce("component", "head").alias("component_id"))
    return signed.select("doc_id", *sets).join(classes, sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of smaller id, with the columns they came with."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return without(docs, copies)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: size of its shingle set, its group's smallest id, and whether it is the one to keep."""
    return near_duplicates(documents(spark, root)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
