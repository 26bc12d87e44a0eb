"""Per-document operators against plain-Python statements of their rules, on odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import chat, licences, packing, repetition, rule_ensemble, token_counts, token_store, vocab
from sensorlake.llm import textarrays as ta

PIECES = ["a", "b", "é", " ", "\n", "\t", ".", "'s", "'", "1", "A", " ", " ", "́", "日", "<|endoftext|>", "#", " the", "The "]
SCHEMA = "doc_id long, text string, n_words string"


def odd_texts(count=400, seed=5):
    """Invented texts with nulls, blanks, repeats, a long one and characters that tokenizers treat specially."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(count)]
    return [None, "", " \n ", "word", "word", "x " * 30000, *made]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "clashing name") for i, t in enumerate(odd_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_statistics(docs, rows):
    got = {r.doc_id: r for r in repetition.judge_quality(docs).collect()}
    for i, text, _ in rows:
        w = words(text)
        uses = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + d for k in range(len(w) - 2) if uses[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        row = got[i]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (row.kept and row.base_failed)


def test_longest_repeat_by_brute_force():
    texts = [t for t in odd_texts(150, seed=6) if len(t or "") < 1000]
    found = ta.words(ta.Texts.of(pa.array(texts)))
    lengths = repetition.repeat_lengths(found)
    for i, text in enumerate(texts):
        w = words(text)
        for a in range(len(w)):
            same = [next((k for k in range(len(w)) if max(a, b) + k >= len(w) or w[a + k] != w[b + k]), 0) for b in range(len(w)) if b != a]
            assert lengths[found.offsets[i] + a] == max(same, default=0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_prefix_counts_equal_the_tokenizer(name):
    path = vocab.tokenizer_path(name)
    tokenizer, encoder = Tokenizer.from_file(path), vocab.PieceEncoder.open(path)
    texts = odd_texts(3000, seed=7)
    block = ta.Texts.of(pa.array(texts))
    ids, at = encoder.encode(block)
    ends, counts, offsets = encoder.prefix_counts(block)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        if offsets[i + 1] > offsets[i]:
            k = (offsets[i] + offsets[i + 1]) // 2
            prefix = (text or "").encode()[: ends[k]].decode()
            assert counts[k] == len(tokenizer.encode(prefix, add_special_tokens=False).ids)


def test_token_counts(docs, rows):
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path, limit=20).collect()}
    for i, text, _ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 20)
        assert got[i].fit_bytes == got[i].n_bytes or n > 20


def doubled(count=10):
    """Two made-up strings, each the other with a and b swapped, that hashes modulo a power of two take for equal."""
    one, two = "a", "b"
    for _ in range(count):
        one, two = one + two, two + one
    return one, two


def test_swapped_strings_are_told_apart(spark):
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    one, two = doubled()
    rows = [(1, one), (2, two), (3, f"{one}\n{two}"), (4, f"{one}\n{one}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counts == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in rows}
    ids, at = vocab.PieceEncoder.open(path).encode(ta.Texts.of(pa.array([one, two])))
    assert ids[at[1] :].tolist() == tokenizer.encode(two, add_special_tokens=False).ids
    assert {r.doc_id: r.n_dup_lines for r in repetition.judge_quality(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 1}


def test_longest_prefix_inside_a_piece(spark):
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(8)
    # Made-up texts: no spaces, long words, and special strings between words.
    texts = ["".join(draw.choices("水火山川日月人大小上下", k=90)), "".join(draw.choices("abcdefghijkLMNOP0123", k=150)), "one two <|endoftext|> three four " * 6]
    texts += ["internationalisation of counterrevolutionaries " * 8, "<|endoftext|>" * 30, " " * 40 + "x" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (1, 20):
        got = {r.doc_id: r.fit_bytes for r in token_counts.count_tokens(docs, path, limit).collect()}
        for i, text in enumerate(texts):
            fits = [k for k in range(len(text) + 1) if len(tokenizer.encode(text[:k], add_special_tokens=False).ids) <= limit]
            assert got[i] == len(text[: fits[-1]].encode()), (i, limit)


def test_token_store_round_trip(spark, docs, rows, tmp_path):
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_store.write_tokens(docs, str(tmp_path / "store"), path, 2)
    got = sorted(token_store.read_documents(spark, str(tmp_path / "store")).collect())
    start = 0
    for row, (i, text, _) in zip(got, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_fetch_single_documents(spark, tmp_path):
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(None, "no id"), (None, ""), *((3 * i - 300, f"text number {i}") for i in range(700)), (9, "again")]
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "store"), path, 2)
    wanted = [-300, 9, 10, 1200, 1797, 5000]
    got = token_store.fetch_documents(spark, str(tmp_path / "store"), wanted).collect()
    want = [(i, [*tokenizer.encode(text, add_special_tokens=False).ids, 2]) for i, text in rows if i in wanted]
    assert sorted((r.doc_id, r.ids) for r in got) == sorted(want)
    assert token_store.fetch_documents(spark, str(tmp_path / "store"), []).count() == 0


def test_elias_fano():
    for values in ([], [0], [5, 5, 5], sorted(random.Random(1).choices(range(10**9), k=3000)), list(range(2000))):
        packed = token_store.EliasFano.of(np.array(values, np.int64))
        assert packed.values().tolist() == values
        assert [packed.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_packing_places_every_token_once(docs, rows):
    path = vocab.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, 2, length=1024).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_patterns_cover_the_histogram():
    draw = random.Random(2)
    for kinds in (0, 1, 6, 60):
        counts = {draw.randint(1, 128): draw.randint(1, 500) for _ in range(kinds)}
        slots = Counter()
        for pattern, times in packing.plan_patterns(counts):
            assert sum(k * n for k, n in pattern.items()) <= 128
            for kind, n in pattern.items():
                slots[kind] += n * times
        assert all(slots[k] >= n for k, n in counts.items())


def test_licence_phrases(spark):
    draw = random.Random(3)
    parts = [*licences.PHRASES, "the", "MIT", "license", "License, Version 2", "cc BY-nc", "apache", "é", "\n", "under the"]
    texts = [None, "", *(" ".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(300)), next(iter(licences.NOTICES))]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for p, label in licences.PHRASES.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(","))
    assert got[len(texts) - 1].labels == "mit" and got[len(texts) - 1].score == 1


def test_licence_texts(spark):
    full = dict(licences.known_templates()[len(licences.NOTICES) :])
    paragraph = full["mit"].split("\n\n")[4]
    quoted = {
        **{label: text for label, text in full.items()},
        "mit": f"Some words before. {paragraph} And after.",
        "lgpl-3": "Licensed under the GNU Lesser General Public License version 3",
        "agpl-3": "licensed under the GNU Affero General Public License, version 3.",
        "": "licensed by us or under some other terms the gnu of the general store has a public license but no version 3",
    }
    docs = spark.createDataFrame(list(enumerate(quoted.values())), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    for i, label in enumerate(quoted):
        assert (label in got[i].labels.split(",")) and (len(quoted[label]) > 2000 or got[i].labels == label), (label, got[i].labels)
    spans = got[list(quoted).index("mit")].spans
    assert [(s.first_word, s.last_word, s.label) for s in spans] == [(3, got[list(quoted).index("mit")].n_words - 3, "mit")]
    own = spark.createDataFrame([("house", "you may read this at home")], "label string, text string")
    asked = spark.createDataFrame([(1, "Note: you may read this at home, only"), (2, paragraph)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licences.scan_licences(asked, own).collect()} == {1: "house", 2: ""}


def test_chat_reads_back(spark):
    draw = random.Random(4)
    # Made-up turns full of control strings and backslashes.
    parts = ["\\", "<", "</s>", "[INST]", "/INST]", "<|end|>", "|end|>", "a ", "é", "<|endoftext|>"]
    turns = [(c, t, draw.choice(["user", "assistant", None]), draw.choice([None, "".join(draw.choices(parts, k=9))])) for c in range(40) for t in range(c % 5)]
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    read = chat.read_turns(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path), path)
    got = {(r.conv_id, r.place): (r.role, r.text, r.loss_text) for r in read.collect()}
    assert got == {(c, t): (role or "", text or "", (text or "") if role == "assistant" else "") for c, t, role, text in turns}
    digests = {r.conv_id: r for r in chat.digest(read).collect()}
    for c in {t[0] for t in turns}:
        own = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == c)
        assert digests[c].turns_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_quality_scores_on_held_out_labels(spark, data_root):
    from pyspark.sql import functions as F

    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{n}.parquet")) for n in ("documents", "labels"))
    scored = rule_ensemble.score_quality(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    pairs = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in pairs]) > 0.9


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = vocab.tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(none, str(tmp_path / "none"), path, 2)
    from pyspark.sql import functions as F

    for result in (
        repetition.judge_quality(none),
        token_counts.count_tokens(none, path),
        token_store.read_documents(spark, str(tmp_path / "none")),
        packing.pack_documents(none, path, 2),
        licences.scan_licences(none),
        rule_ensemble.score_quality(none, labels, F.lit(False)),
    ):
        assert result.count() == 0
