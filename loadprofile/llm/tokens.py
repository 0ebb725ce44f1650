"""Byte-pair encoding as a deterministic automaton over tokens.

Reading a word means walking an automaton whose states are tokens (the arc taken last) and whose arcs are labelled with
tokens.  It starts with one arc per base symbol.  Each merge (u, v) -> w then adds its gadget: the arc v out of state u
closes, and a new arc w opens that can be entered where u could and continues where v could.  After the last merge,
every word has exactly one path, and that path is its encoding.

The arcs that w inherits are not copied: a gadget stores its two parts and its rank, and whether an arc is open is
found by walking back through the gadgets, once, and then kept in a table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadprofile.llm.common import documents, text_blocks

# Arcs in the table, and encoded words and pieces, that are kept before each starts afresh.
MAX_TABLE, MAX_WORDS, MAX_PIECES = 500_000, 200_000, 600_000


def byte_symbols() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte that has none of its own."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in own)}


class MergeAutomaton:
    """Encoder and decoder compiled from a BPE tokenizer's JSON text, for tokenizers that drop white space."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        self.splitter = Tokenizer.from_str(definition)
        self.ids: dict[str, int] = model["vocab"]
        self.ending = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.labels = [""] * size
        for label, i in [*self.ids.items(), *self.special.items()]:
            self.labels[i] = label
        self.left, self.right, self.rank = [-1] * size, [-1] * size, [-1] * size
        self.gadgets: dict[tuple[int, int], int] = {}
        self.table: dict[tuple[int, int], bool] = {}
        self.arcs = {label: i for label, i in self.ids.items() if len(label.removesuffix(self.ending) or label) == 1}
        for rank, merge in enumerate(model["merges"]):
            self._add_gadget(rank, *(merge.split(" ") if isinstance(merge, str) else merge))
        # By the last three symbols of an arc's label: how long such labels get.
        self.reach: dict[str, int] = {}
        for label in self.arcs:
            body = label.removesuffix(self.ending) or label
            tail = label[-3 - len(label) + len(body):]
            self.reach[tail] = max(self.reach.get(tail, 0), len(body))
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        steps = (rules["normalizer"] or {}).get("normalizers", []), (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        lowers = [s["type"] for s in steps[0]] == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps[1]] == ["Split", "ByteLevel"]
        self.plain = regex.compile(steps[1][0]["pattern"]["Regex"]) if lowers else None
        self.spelling = byte_symbols()

    def _add_gadget(self, rank: int, u: str, v: str) -> None:
        w, a, b = self.ids[u + v], self.ids[u], self.ids[v]
        self.gadgets[a, b] = rank
        self.left[w], self.right[w], self.rank[w] = a, b, rank
        if u in self.arcs and v in self.arcs and self._open(a, b, rank):
            self.arcs[u + v] = w  # else earlier merges break this text up before the merge can build it

    def _open(self, u: int, v: int, before: int) -> bool:
        """Whether arc ``v`` leaves state ``u`` after all gadgets of a rank below ``before``."""
        left, right, rank = self.left, self.right, self.rank
        while True:
            joined = self.gadgets.get((u, v))
            if joined is not None and joined < before:
                return False
            # Undo the later of the two tokens' last merges.  Of equal merges the left one was made first.
            if rank[u] > rank[v]:
                before, u = min(before, rank[u]), right[u]
            elif rank[v] >= 0:
                before, v = min(before, rank[v] + 1), left[v]
            else:
                return True

    def _learn(self, step: tuple[int, int]) -> bool:
        if len(self.table) >= MAX_TABLE:
            self.table.clear()
        self.table[step] = self._open(*step, len(self.gadgets))
        return self.table[step]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one pre-split word, already spelled in the vocabulary's symbols.

        Each position has one state, the arc that ends there on the only path, so a word is read once from left to right.
        """
        arcs, table, reach, last = self.arcs, self.table, self.reach, len(word)
        states, starts = [-1] * (last + 1), [0] * (last + 1)
        for end in range(1, last + 1):
            ending = "" if end < last else self.ending
            for start in range(max(0, end - reach.get(word[max(0, end - 3):end] + ending, 2)), end):
                arc = arcs.get(word[start:end] + ending)
                if arc is not None:
                    step = (states[start], arc)
                    if start == 0 or (table[step] if step in table else self._learn(step)):
                        states[end], starts[end] = arc, start
                        break
        path = []
        while last:
            path.append(states[last])
            last = starts[last]
        return path[::-1]

    def split(self, piece: str) -> list[str]:
        """A piece's words in the vocabulary's symbols, as the tokenizer's own normalizer and splitter give them."""
        if self.plain and piece and max(piece) < "\u0250":  # below, lower() is all that these normalizers do
            return [w.encode().decode("latin-1").translate(self.spelling) for w in self.plain.findall(piece.lower())]
        if self.splitter.normalizer:
            piece = self.splitter.normalizer.normalize_str(piece)
        return [word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(piece)]

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a piece of text that starts and ends between words, as little-endian 32-bit integers."""
        for name, i in self.special.items():
            if name in piece:
                return i.to_bytes(4, "little").join(map(self.encode_piece, piece.split(name)))
        return b"".join([self.words.get(word) or self._new_word(word) for word in self.split(piece)])

    def _new_word(self, word: str) -> bytes:
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        ids = np.array(self.encode_word(word), "<u4").tobytes()
        if len(word) <= 40:
            self.words[word] = ids
        return ids

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as binary.  White space only separates words, so each distinct piece is encoded once."""
        pieces = pc.split_pattern(texts.fill_null(""), " ")
        words = pieces.flatten().dictionary_encode()
        if len(self.pieces) + len(words.dictionary) > MAX_PIECES:
            self.pieces.clear()
        ids = []
        for piece in words.dictionary.to_pylist():
            known = self.pieces.get(piece)
            if known is None:
                known = self.encode_piece(piece)
                if len(piece) <= 40:
                    self.pieces[piece] = known
            ids.append(known)
        pool, sizes = np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids], np.int64)
        codes = words.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        every = pool[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], counts) + np.arange(ends[-1])]
        offsets = 4 * ends[np.asarray(pieces.offsets) - pieces.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(every)]).cast(pa.binary())

    def decode(self, ids: bytes) -> str:
        """The labels along the path: joined by the tokenizer's decoder, or by spaces if it has none."""
        labels = list(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return self.splitter.decoder.decode(labels) if self.splitter.decoder else " ".join(labels)


@lru_cache(maxsize=2)
def compiled(definition: str) -> MergeAutomaton:
    return MergeAutomaton(definition)


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of each row: the ids of its whole text as binary, and the text they decode to.

    ``tokenizer`` is the path of a tokenizer's JSON file, read on the driver.  ``ids`` are little-endian unsigned 32-bit
    integers.  NULL and empty texts have no ids.  Special tokens written in a text get their own ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(definition.value)
        for batch, _, _ in text_blocks(batches):
            ids = automaton.encode_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(map(automaton.decode, ids.to_pylist()), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text they decode to."""
    return tokenized(documents(spark, root), word_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
