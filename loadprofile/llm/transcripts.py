"""Recover who speaks in plain-text transcripts, and write them as chat turns.

A hidden Markov model reads a transcript line by line.  Its states are the roles, each as the first line of a turn or a
further one; what it sees of a line are the speaker marker before a colon (if any), a blank line above, and the line's
length.  All probabilities are counts over labelled lines.  Viterbi's algorithm finds the likeliest sequence of states,
also where markers are missing, and every turn is written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
MARKER = re.compile(r"\s*[#*>\[]*\s*([^\W\d_][\w ]{0,18}?)\s*[\])*]*:\**\s*")
MAX_MARKERS = 1000  # the most frequent markers have counts of their own, all others share theirs
OTHER = "other marker"
TURN = "<|{role}|>\n{text}\n<|end|>\n"


def features(lines: list[str]) -> list[tuple[str, str, str]]:
    """(marker, blank line above, length class) of each line."""
    out, above = [], "start"
    for line in lines:
        found = MARKER.match(line)
        marker = "marker " + found[1].lower() if found else "no marker"
        out.append((marker, f"above {above}", f"length {min(len(line), 2000).bit_length()}"))
        above = "text" if line.strip() else "blank"
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for lines in batch.column(0).to_pylist():
            before = "start"
            for line, seen in zip(lines, features([x["line"] or "" for x in lines])):
                state = f"{line['role']} {'first' if line['first'] else 'more'}"
                counts.update([(before, state), *((state, x) for x in seen)])
                before = state
    rows = list(counts.items())
    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k, _ in rows], pa.string()), pa.array([k[1] for k, _ in rows], pa.string()),
                                      pa.array([n for _, n in rows], pa.int64())], ["state", "seen", "n"])


class RoleModel:
    """Log probabilities of the hidden Markov model, from (state, seen, n) counts."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.states = [f"{r} {p}" for r in ROLES for p in ("first", "more")]
        at = {s: i for i, s in enumerate(self.states)}
        size = len(at)
        self.first, self.step, self.seen = np.ones(size), np.ones((size, size)), {}
        for state, seen, n in counts:
            if seen in at and state == "start":
                self.first[at[seen]] += n
            elif seen in at:
                self.step[at[state], at[seen]] += n
            else:
                self.seen.setdefault(seen, np.full(size, 0.1))[at[state]] += n
        totals = self.step.sum(0) + self.first
        self.seen = {k: np.log(v / totals) for k, v in self.seen.items()}
        self.new = np.log(0.1 / totals)
        self.other = self.seen.get(OTHER, self.new)
        # A further line belongs to the role that spoke before, and no transcript starts with one.
        role = np.arange(size) // 2
        possible = (np.arange(size) % 2 == 0) | (role[:, None] == role)
        self.step = np.log(np.where(possible, self.step / self.step.sum(1, keepdims=True), 1e-300))
        self.first = np.log(np.where(np.arange(size) % 2 == 0, self.first / self.first.sum(), 1e-300))

    def decode(self, lines: list[str]) -> list[tuple[str, bool]]:
        """(role, first line of a turn) of each line, by Viterbi's algorithm."""
        score, back = None, []
        for seen in features(lines):
            emit = sum(self.seen.get(x, self.other if x.startswith("marker ") else self.new) for x in seen)
            if score is None:
                score = self.first + emit
            else:
                ways = score[:, None] + self.step
                back.append(ways.argmax(0))
                score = ways.max(0) + emit
        path = [int(score.argmax())]
        for way in reversed(back):
            path.append(int(way[path[-1]]))
        return [(ROLES[s // 2], s % 2 == 0) for s in reversed(path)]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Count over all rows; ``labelled.lines`` is an array of (role, first, line) per transcript.

    Roles other than the known three, or NULL, count as ``user``.
    """
    role = lambda x: F.when(x["role"].isin(*ROLES), x["role"]).otherwise("user")
    lines = F.transform("lines", lambda x: F.struct(role(x).alias("role"), F.coalesce(x["first"], F.lit(False)).alias("first"), x["line"].alias("line")))
    counts = labelled.where(F.size("lines") > 0).select(lines.alias("lines")).mapInArrow(_count, "state string, seen string, n long").groupBy("state", "seen").agg(F.sum("n").alias("n"))
    marker = F.col("seen").startswith("marker ")
    common = counts.where(marker).groupBy("seen").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "seen").limit(MAX_MARKERS).select("seen", F.lit(True).alias("common"))
    shared = F.when(marker & F.col("common").isNull(), OTHER).otherwise(F.col("seen")).alias("seen")
    rows = counts.join(common, "seen", "left").groupBy("state", shared).agg(F.sum("n").alias("n"))
    return RoleModel([tuple(r) for r in rows.collect()])


def parsed(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """(conv_id, turns, chat) of each row of ``conv_id`` and ``transcript``.

    ``turns`` holds the role and text of each turn without speaker markers, ``chat`` their canonical rendering.  A NULL
    or blank transcript has no turns and an empty chat.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, chats = [], []
            for text in batch.column(1).to_pylist():
                turns = []
                lines = text.split("\n") if text and text.strip() else []
                for line, (role, first) in zip(lines, shared.value.decode(lines) if lines else []):
                    if first:
                        turns.append({"role": role, "text": MARKER.sub("", line, count=1) if MARKER.match(line) else line})
                    else:
                        turns[-1]["text"] += "\n" + line
                for t in turns:
                    t["text"] = t["text"].strip()
                every.append(turns)
                chats.append("".join(TURN.format(role=t["role"], text=t["text"]) for t in turns))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(every, pa.list_(turn)), pa.array(chats, pa.string())], ["conv_id", "turns", "chat"])

    return transcripts.select("conv_id", "transcript").mapInArrow(
        run, "conv_id long, turns array<struct<role:string,text:string>>, chat string")
