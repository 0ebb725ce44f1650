"""Token ids in files: canonical Huffman codes of limited length, in blocks that are read independently.

A token folder holds three Parquet tables.  ``codebook`` has the code length of every id, from the counts of all ids.
``blocks`` has one row per block of whole documents in ascending id order: their ids and lengths, the position of the
first token in the whole collection, the code bits, and the bit offset of every 256th token.  ``plain`` holds the ids
before coding.  Codes of one length are consecutive numbers in id order, so the lengths alone define them, and a table
indexed by the next bits gives each token at once.  The offsets let all stretches of a block be decoded in step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadprofile.llm.common import documents, text_blocks
from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.session import run_folder

LONGEST_CODE = 20
STRETCH = 256  # tokens between two stored bit offsets
BLOCK_TOKENS = 400_000
MAX_PIECES, MAX_PIECE_BYTES = 2_000_000, 32 << 20  # whose ids a worker keeps

# Kinds of bytes: letters, digits, other visible ASCII signs, the space, and other ASCII white space; 0 for the rest.
LETTER, DIGIT, SIGN, SPACE, BREAK = range(1, 6)
KINDS = bytes(0 if b > 126 else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN if b > 32
              else SPACE if b == 32 else BREAK if 9 <= b <= 13 else 0 for b in range(256))


def _cuts() -> bytes:
    """Whether a text can be cut before a byte, by the kinds of the byte before it, of itself, and of the next, as one number."""
    cut = np.zeros((6, 6, 6), bool)
    visible = slice(LETTER, SIGN + 1)
    # The last of several blanks before a word is parted from the others.
    cut[visible, SPACE:], cut[:, SPACE:, visible] = True, True
    cut[BREAK, visible] = True
    cut[LETTER, DIGIT:SIGN + 1] = cut[DIGIT, LETTER] = cut[DIGIT, SIGN] = True
    return cut.tobytes().ljust(256, b"\0")


CUTS = _cuts()


class Encoder:
    """A byte-level tokenizer that encodes each distinct piece of text once.

    Its splitter parts letters, digits, signs and white space, but joins one space to what follows it and an apostrophe to
    some letters.  So a text can be cut at most changes between these kinds without changing any id.  Only ASCII
    characters and the letters from À to ÿ count; next to others, nothing is cut.  Tokenizers that split or change texts in other ways get them whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # it runs in the task's own thread
        self.tokenizer, rules = Tokenizer.from_str(definition), json.loads(definition)
        splitter = rules["pre_tokenizer"] or {}
        self.cuts = (rules["normalizer"] is None and rules["post_processor"] is None and splitter.get("type") == "ByteLevel"
                     and splitter["use_regex"] and not splitter["add_prefix_space"]
                     and not any(t["content"].split() != [t["content"]] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]))
        self.special = [t["content"].encode() for t in rules["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each text in ``data``, as little-endian unsigned 32-bit integers."""
        raw, some = data.tobytes(), offsets[1:] > offsets[:-1]
        kind = np.frombuffer(bytearray(raw.translate(KINDS)), np.uint8)
        accented = np.flatnonzero(data == 0xC3)  # starts U+00C0 to U+00FF: letters, but for two signs
        accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
        kind[accented] = kind[accented + 1] = LETTER
        around = 6 * kind
        around[1:] += 36 * kind[:-1]
        ahead = np.zeros_like(kind)
        ahead[:-1] = kind[1:]
        ahead[offsets[1:][some] - 1] = 0
        start = np.frombuffer(bytearray((around + ahead).tobytes().translate(CUTS)), bool) if self.cuts else np.zeros(len(data), bool)
        for name in self.special:  # what surrounds a special token is split as if the text ended there, so such texts stay whole
            at = raw.find(name)
            while at >= 0:
                text = np.searchsorted(offsets, at, "right")
                start[offsets[text - 1]:offsets[text]] = False
                at = raw.find(name, offsets[text])
        start[offsets[:-1][some]] = True
        starts = np.flatnonzero(start)
        places = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(raw)]).dictionary_encode()
        known = self._learnt(pieces.dictionary)[pieces.indices.to_numpy()]
        counts = self.sizes[known]
        total = np.concatenate([[0], np.cumsum(counts)])
        every = self.ids[np.repeat((np.cumsum(self.sizes) - self.sizes)[known] - total[:-1], counts) + np.arange(total[-1])].tobytes()
        at = 4 * total[np.searchsorted(starts, offsets)]
        return [every[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]

    def _learnt(self, pieces: pa.Array) -> np.ndarray:
        """Where each of these distinct pieces stands among the known ones; new ones are encoded and added."""
        if len(self.known) > MAX_PIECES or self.known.nbytes > MAX_PIECE_BYTES:
            self._forget()
        places = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self.known) + np.arange(len(new))
        fresh = pieces.take(pa.array(new))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in fresh.to_pylist()], add_special_tokens=False)]
        self.known = pa.concat_arrays([self.known, fresh])
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, encoded), np.int64))
        return places


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's JSON text, kept for the next task of the same worker."""
    return Encoder(definition)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``longest`` bits, by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0):]
    n = len(order)
    if n < 2:
        lengths[order] = 1
        return lengths
    weights, packages, levels = counts[order], np.zeros(0, np.int64), []
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < n)
        packages = items[rank][:len(items) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * n - 2
    for leaf in reversed(levels):
        leaves = np.count_nonzero(leaf[:take])
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class Code:
    """Encoding and decoding tables of the canonical code with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0):]
        room = 1 << (LONGEST_CODE - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(room) - room).astype(np.uint64) << np.uint64(64 - LONGEST_CODE)
        self.table = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.table[:room.sum()] = np.repeat(order, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code bits, and the bit offset of every ``STRETCH``-th id."""
        ends = np.cumsum(self.lengths[ids])
        starts = ends - self.lengths[ids]
        word, shift, codes = starts >> 6, (starts & 63).astype(np.uint64), self.codes[ids]
        bits = np.zeros(int(word[-1]) + 2, np.uint64)
        bits[:-1] = np.bitwise_or.reduceat(codes >> shift, np.searchsorted(word, np.arange(word[-1] + 1)))
        over = np.flatnonzero((ends - 1) >> 6 > word)
        bits[word[over] + 1] |= codes[over] << (np.uint64(64) - shift[over])
        return bits.astype("<u8").tobytes(), starts[::STRETCH]

    def decode(self, data: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        bits = np.concatenate([np.frombuffer(data, "<u8"), np.zeros(1, np.uint64)])
        out, at, end = np.zeros((STRETCH, len(offsets)), np.uint32), offsets.copy(), len(bits) - 2
        for row in out:
            word, shift = np.minimum(at >> 6, end), (at & 63).astype(np.uint64)
            ahead = (bits[word] << shift) | (bits[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift))
            row[:] = self.table[ahead >> np.uint64(64 - LONGEST_CODE)]
            at += self.lengths[row]
        return out.T.ravel()[:n]


def _blocks(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = encoder(definition.value), TaskContext.get().partitionId(), 0
        names, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "doc_ids": names, "sizes": [len(t) // 4 for t in texts], "ids": b"".join(texts)}], schema)

        end = end_id.to_bytes(4, "little")
        for batch, data, offsets in text_blocks(batches, 8 << 20):  # larger blocks repeat more pieces
            for name, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(data, offsets)):
                names.append(name)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield block()
                    names, texts, size, number = [], [], 0, number + 1
        if names:
            yield block()

    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            one = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            one[:len(total)] += total
            total = one
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each document, and write the token folder ``path``.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``; NULL texts are empty.  ``tokenizer`` is the path of a
    byte-level tokenizer's JSON file, read on the driver.  A table without rows gives a folder without blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(definition, end_id), "part long, number long, doc_ids array<long>, sizes array<long>, ids binary")
     .write.option("compression", "zstd").parquet(f"{path}/plain"))
    plain = spark.read.parquet(f"{path}/plain")
    # One row per id of the vocabulary at most.
    counts = plain.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")

    # A block starts where those before it end: within its part, and after all earlier parts.
    sizes = plain.select("part", "number", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("earlier"))
    starts = (sizes.withColumn("within", before(Window.partitionBy("part").orderBy("number"))).join(parts, "part")
              .select("part", "number", (F.col("earlier") + F.col("within")).alias("start")))
    table = spark.sparkContext.broadcast(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(table.value)
        for batch in batches:
            for i in range(batch.num_rows):
                bits, offsets = code.encode(np.frombuffer(batch.column(4)[i].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(i, 1) for c in batch.columns[:4]], pa.array([bits], pa.binary()), pa.array([offsets.tolist()], pa.list_(pa.int64()))],
                    ["part", "number", "doc_ids", "sizes", "bits", "offsets"])

    coded = plain.select("part", "number", "doc_ids", "sizes", "ids").mapInArrow(
        encode, "part long, number long, doc_ids array<long>, sizes array<long>, bits binary, offsets array<long>")
    # Blocks are large and few, so their starts go to them, and no bits are shuffled.
    coded.join(bounded_broadcast(starts), ["part", "number"]).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a token folder; ``ids`` are little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()["length"].to_numpy()
    table = spark.sparkContext.broadcast(book)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(table.value)
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = code.decode(row["bits"], np.array(row["offsets"], np.int64), int(ends[-1])).astype("<u4").tobytes()
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    return (spark.read.parquet(f"{path}/blocks").select("doc_ids", "sizes", "start", "bits", "offsets")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' ids to a token folder, read it back, and return each document's place, length and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, root), path, byte_tokenizer(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
