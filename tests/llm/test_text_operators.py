"""The text operators against brute-force versions, on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadprofile.llm import common, hosts, leakage, lines, near_duplicates, quality, repeats, shards, token_files, tokens, transcripts
from loadprofile.llm.components import connected_components

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _measures string, kept boolean"
BLANKS = r"[\x20\x09-\x0D]+"


def made_texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["the", "Ána", "of", "sea", "x1", "ñu", "Wind", "a", "to", "row", "é", "mill"]
    texts = []
    for _ in range(60):
        texts.append("\n".join(" ".join(rng.choices(vocabulary, k=rng.randrange(1, 14))) for _ in range(rng.randrange(1, 8))))
    for text in texts[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [text, " ".join(words), text + " " + texts[3]]
    return texts + [None, "", " \n\t", "one", "\n\n", "<|endoftext|> a", "word " * 3000, "aaaa" * 500, "ΟΔΟΣ'ΑΒΓ one two three four five six seven eight nine"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """A documents table with NULLs and with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 else "en", f"s{i % 2}", 1, "m", True) for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text, pattern=BLANKS):
    return [w for w in re.split(pattern, text or "") if w]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_measures(docs, texts):
    for row in quality.with_measures(docs, "m").select("doc_id", "m.*").collect():
        text, words = texts[row.doc_id] or "", split(texts[row.doc_id])
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        filled = [x for x in text.split("\n") if split(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(inside))


def test_limits_follow_the_source(spark):
    text = "plain words about nothing at all that go on for long enough to pass the rules here and there again now"
    rows = [(i, text if i else "## " + text.replace(" ", "## "), "en", "clean") for i in range(50)]
    rows += [(100 + i, "## " + text.replace(" ", "## "), "en", "manuals") for i in range(50)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(1, 50)) | set(range(100, 150))


def test_leakage(spark, docs, texts):
    items = [(1, " ".join(split(texts[0])[:14])), (2, texts[5]), (2, texts[5]), (3, "Wind, mill"), (4, None), (5, "..."), (10, "not there at all"), (11, texts[len(texts) - 1])]
    breaks = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        words = split(low(text), breaks)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in leakage.leakage(docs, table).collect()}
    for i, text in texts.items():
        words, hit, names = split(low(text), breaks), set(), set()
        for w, owners in windows.items():
            for a in range(len(words) - len(w) + 1):
                if tuple(words[a:a + len(w)]) == w:
                    hit.update(range(a, a + len(w)))
                    names |= owners
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(names))
    clean = leakage.without_leaks(docs, table)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i in texts if not found[i].n_hit}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = split(low(text))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in texts}


def test_chains_of_near_duplicates(spark, monkeypatch):
    """Texts that slide along a longer one: neighbours are similar, and the first and last have nothing in common."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "MEETING_BLOCK", 8)
    rng = random.Random(11)
    rows = {}
    ids = rng.sample(range(1000), 240)
    for chain in range(3):
        words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        for i in range(80):
            rows[ids.pop()] = (chain, " ".join(words[4 * i:4 * i + 64]))
    frame = spark.createDataFrame([(i, text) for i, (_, text) in rows.items()], "doc_id long, text string")
    first = {chain: min(i for i, (c, _) in rows.items() if c == chain) for chain in range(3)}
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert got == {i: first[chain] for i, (chain, _) in rows.items()}


def test_members_of_a_large_bucket_are_sent_once(spark):
    """Half of a bucket belongs together and the rest are on their own; only these meet everyone."""
    keys = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(1).cast("long").alias("key"))
    found = keys.where("doc_id < 300").select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("component"))
    zero = F.lit(0).cast("long")
    signed = keys.select("doc_id", zero.alias("n_shingles"), F.array(zero).alias("bands"), *[zero.alias(w) for w in near_duplicates.WORDS])
    assert near_duplicates._meetings(keys, found, signed).count() == 300 + 600


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_lines_within_one_word(docs, texts):
    first = {}
    for i, text in texts.items():
        for at, line in enumerate((text or "").split("\n")):
            words = tuple(split(low(line)))
            if words:
                first.setdefault(words, (i, at))

    def near(a, b):
        if min(len(a), len(b)) < lines.MIN_WORDS:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long_ = sorted((a, b), key=len)
        return len(long_) == len(short) + 1 and any(long_[:j] + long_[j + 1:] == short for j in range(len(long_)))

    want = {at for w, at in first.items() if not any(other < at and near(w, v) for v, other in first.items())}
    assert {(r.doc_id, r.at) for r in lines.kept_lines(docs).collect()} == want
    assert lines.without_repeated_lines(docs).columns == docs.columns


def test_few_other_texts_are_looked_at_again(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    wanted = docs.where("doc_id % 10 = 0")
    found = {r.doc_id for r in lines._perhaps_among(docs, wanted).collect()}
    assert found >= set(range(0, 20_000, 10)) and len(found) < 3_500


def test_only_texts_that_may_go_are_shuffled(spark, monkeypatch):
    """With one bit for each id, others come through the bitmap too; they stay, as do columns named like the bitmap's."""
    monkeypatch.setattr(common, "BITS_PER_ID", 1)
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit(1).alias("part"))
    left = common.without(docs, docs.where("doc_id % 10 = 0"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(2_000) if i % 10]
    assert len(common.perhaps_among(docs, docs.where("doc_id = 7")).collect()) < 2_000


def test_partners_are_found_without_shuffling_other_texts(spark, monkeypatch):
    """Of 300 different texts, one has a copy with a word more; no others are compared or moved."""
    met = []
    real = near_duplicates.perhaps_among
    monkeypatch.setattr(near_duplicates, "perhaps_among", lambda docs, ids: met.append(real(docs, ids)) or met[-1])
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[5] + " more")], "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates.one_of_each(docs).collect()} == set(range(300))
    assert met and all(m.count() < 30 for m in met)


def test_short_lines_go_when_repeated_exactly(spark, scratch):
    long = "one two three four five six seven eight"
    rows = [(1, f"All rights reserved.\n\n{long}"), (2, "News\nall  rights reserved.\n \nNo rights reserved."), (3, f"{long} nine\nNews\nmore"), (4, "News"), (5, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(table).collect()} == {
        1: rows[0][1], 2: "News\n \nNo rights reserved.", 3: "more", 5: " "}
    table.write.parquet(f"{scratch}/documents.parquet")
    assert {tuple(r) for r in lines.line_report(spark, scratch).collect()} == {(1, 2, 0), (2, 3, 1), (3, 3, 2), (4, 1, 1), (5, 0, 0)}


def test_repeats(docs, texts):
    seen = {}
    for row in sorted(repeats.without_repeats(docs).collect()):
        raw = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if seen.setdefault(raw[i:i + 50], row.doc_id) < row.doc_id:
                gone[i:i + 50] = True
        runs = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)])
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), gone.sum(), runs)
        assert bytes(row.kept) == bytes(np.frombuffer(raw, np.uint8)[~gone])


def test_automaton_equals_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_file(tokens.word_tokenizer())
    for row in tokens.tokenized(docs, tokens.word_tokenizer()).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, texts, scratch):
    token_files.write_token_files(docs, f"{scratch}/t", token_files.byte_tokenizer(), end_id=2)
    tokenizer, at = Tokenizer.from_file(token_files.byte_tokenizer()), 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch}/t").collect()):
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert row.start == at and np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)


def test_pieces_encode_as_whole_texts_do():
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "a", "b'll", "é", "λό", "1", "23", "!", "<|endoftext|>", "x y", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(30_000)]
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    definition = open(token_files.byte_tokenizer(), encoding="utf-8").read()
    got = token_files.Encoder(definition).encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
    want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for text, ids, encoding in zip(texts, got, want):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.ids, repr(text)


def test_words_with_accents_are_pieces_of_their_own():
    encoder = token_files.Encoder(open(token_files.byte_tokenizer(), encoding="utf-8").read())
    text = ("été à même " * 50 + "3×é").encode()
    encoder.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert {"été", " été", " à", " même"} <= {p.decode() for p in encoder.known.to_pylist()}


def test_token_files_hold_long_runs_of_blanks(spark, scratch):
    long = {1: "a" + " " * 2_000_000 + "b", 2: "a" + "\n" * 2_000_000 + "b"}
    token_files.write_token_files(spark.createDataFrame(list(long.items()), "doc_id long, text string"), f"{scratch}/t", token_files.byte_tokenizer(), end_id=2)
    tokenizer = Tokenizer.from_file(token_files.byte_tokenizer())
    got = {r.doc_id: np.frombuffer(r.ids, "<u4")[:-1].tolist() for r in token_files.read_token_files(spark, f"{scratch}/t").collect()}
    assert {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in got.items()} == long


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 9], [1] * 33, [2**i for i in range(40)]])
def test_code_lengths_are_limited_and_complete(counts):
    lengths = token_files.code_lengths(np.array(counts))
    used = lengths[np.array(counts) > 0]
    assert used.max() <= token_files.LONGEST_CODE and (len(used) == 1 or sum(2.0**-used) == 1)


def test_shards(docs, texts):
    rows = shards.sharded(docs, 4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_packing_balances_every_measure():
    items = np.random.default_rng(1).integers(1, 1000, (5000, 3)).astype(float)
    loads = np.array([items[shards.pack(items, 16) == s].sum(0) for s in range(16)])
    assert (abs(loads / loads.mean(0) - 1) < 0.02).all()


def test_hosts(spark):
    # Made-up pages: three hosts link mostly to a blocked one.
    rows = [(1, "http://A.net/x?q", None), (2, "https://www.example.net/en/a#t", ""), (3, "http://example.com/de/", ""), (4, None, "x"), (5, "no url", "x"),
            (6, "http://spam.io/", '<a href="http://a.net/1"><a href="//a.net/2">'), (7, "http://fine.io/", '<a href="http://x.org/fr/">'), (8, "http://x.org/fr/", "")]
    got = {r.page_id: tuple(r)[1:] for r in hosts.judged(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("a.net", "/x", "net/", "block"), 2: ("www.example.net", "/en/a", "example.net/en/", "allow"),
                   3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("spam.io", "/", None, "block"), 7: ("fine.io", "/", None, "allow"), 8: ("x.org", "/fr/", "org/fr/", "allow")}


def test_links_to_hosts_without_pages(spark):
    # Made-up pages; gone.net, lost.gone.net and the fine hosts have none.
    link = '<a href="http://{}/">'.format
    html = {1: link("gone.net"), 2: link("lost.gone.net") + link("gone.net"), 3: link("gone.net") + "".join(link(f"fine{i}.io") for i in range(9)), 4: link("h5.io"), 5: ""}
    pages = spark.createDataFrame([(i, f"http://h{i}.io/", text) for i, text in html.items()], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in hosts.judged(pages).collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_transcripts(spark):
    # Made-up chats; every second one is held out.
    talk = lambda i: [("user", True, f"User: what about {i}?"), ("assistant", True, "Bot: well."), ("assistant", False, "It depends on many things."), ("user", True, "User: thanks")]
    table = spark.createDataFrame([(i, talk(i)) for i in range(40)], "conv_id long, lines array<struct<role:string,first:boolean,line:string>>")
    model = transcripts.fit_roles(table.where("conv_id % 2 = 0"))
    chats = spark.createDataFrame([(i, "\n".join(x[2] for x in talk(i))) for i in range(1, 40, 2)] + [(99, None), (100, " ")], "conv_id long, transcript string")
    for row in transcripts.parsed(chats, model).collect():
        want = [] if row.conv_id > 98 else [("user", f"what about {row.conv_id}?"), ("assistant", "well.\nIt depends on many things."), ("user", "thanks")]
        assert [tuple(t) for t in row.turns] == want


def test_rare_speakers_start_turns(spark):
    # Made-up chats with more speaker names than have counts of their own.
    last = lambda i: ("user", True, f"N{i}: aaaa") if i % 2 else ("assistant", False, "aaaaaaaaaa")
    table = spark.createDataFrame([(i, [("user", True, f"N{i}: aaaa"), ("assistant", True, "Bot: aaaaaa"), last(i)]) for i in range(1200)],
                                  "conv_id long, lines array<struct<role:string,first:boolean,line:string>>")
    found = transcripts.fit_roles(table).decode(["N5000: aaaa", "Bot: aaaaaa", "N5001: aaaa"])
    assert found == [("user", True), ("assistant", True), ("user", True)]


def test_empty_tables(spark, nothing, scratch):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for result in (quality.keep_good(nothing), lines.without_repeated_lines(nothing), near_duplicates.one_of_each(nothing), leakage.without_leaks(nothing, items),
                   repeats.without_repeats(nothing), tokens.tokenized(nothing, tokens.word_tokenizer()), shards.sharded(nothing)):
        assert result.count() == 0
    token_files.write_token_files(nothing, f"{scratch}/t", token_files.byte_tokenizer(), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0
