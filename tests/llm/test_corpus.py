"""Operators that compare documents, against brute force on small made-up corpora."""

import random
import time

import numpy as np
import pytest

from sensorlake.llm import decontamination, near_duplicates, repeated_windows

SCHEMA = "doc_id long, text string, n_words string"


def corpus(seed, count=150):
    """Invented documents: fresh ones, copies with a few words changed, and shared passages."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    made = [[], ["One"], ["one"], ["a", "b", "c"]]
    for _ in range(count):
        kind = draw.random()
        if kind < 0.5:
            words = list(draw.choice(made))
            for _ in range(draw.randint(0, 6)):
                if words:
                    words[draw.randrange(len(words))] = draw.choice(vocabulary)
        else:
            words = draw.choices(vocabulary, k=draw.randint(1, 120))
            words += draw.choice(made)[:60]
        made.append(words)
    return [(0, None, "x"), *((i, " ".join(w), "x") for i, w in enumerate(made, 1))]


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates(spark, seed):
    rows = corpus(seed)
    sets = {}
    for i, text, _ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: r for r in near_duplicates.find_duplicates(spark.createDataFrame(rows, SCHEMA), size=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.kept == (r.component_id == i) and r.n_shingles == len(sets[i]) for i, r in got.items())


@pytest.mark.parametrize("pieces", [1, 2, 7])
def test_matching_signatures_meet_at_a_leader(pieces):
    """Whatever the order of arrival, two signatures above the match threshold share a leader's group."""
    draw = np.random.default_rng(pieces)
    size, matches = near_duplicates.COORDINATES, near_duplicates.MATCHES
    centres = draw.integers(0, 50, (3, size))
    signatures = centres[draw.integers(0, 3, 300)]
    changed = draw.random(signatures.shape) < draw.random((300, 1)) * 0.6
    signatures = np.where(changed, draw.integers(0, 50, signatures.shape), signatures).astype(np.uint32)
    posting = near_duplicates._Posting()
    groups = {}
    for ids in np.array_split(np.arange(300), pieces):
        for leader, member in zip(*(x.tolist() for x in posting.join(ids, signatures[ids]))):
            groups.setdefault(leader, {leader}).add(member)
    met = np.eye(300, dtype=bool)
    for group in groups.values():
        met[np.ix_(list(group), list(group))] = True
    matching = (signatures[:, None] == signatures).sum(axis=2) >= matches
    assert matching.sum() > 1000
    assert not (matching & ~met).any()


def test_repeated_windows(spark):
    rows = corpus(3)
    size = 20
    first = {}
    split = {i: (text or "").split() for i, text, _ in rows}
    for i, w in split.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    got = {r.doc_id: r for r in repeated_windows.remove_repeats(spark.createDataFrame(rows, SCHEMA), size).collect()}
    assert len(got) == len(rows)
    for i, w in split.items():
        gone = {k + d for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for d in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), kept)


def test_leaks_in_any_order(spark):
    item = [f"b{i}" for i in range(30)]
    moved = ["start", *item[15:], "middle", *item[:15]]
    rows = [(1, " ".join(item)), (2, " ".join(moved).upper()), (3, " ".join(item[:12])), (4, None), (5, "b1 b2 b3"), (6, " ".join(item[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "b1")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    whole = [(i, 9, 1, 1.0) for i in (1, 2, 3, 5, 6)]
    assert sorted((r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found) == sorted([(1, 7, 1, 1.0), (2, 7, 2, 1.0), *whole])
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    # Made-up questions.
    items = [(1, "Who wrote Hamlet?"), (2, "who wrote hamlet"), (3, "水の沸点は何度ですか。"), (4, "世界上最高的山峰是哪一座？"), (5, "…?")]
    texts = ["Quiz: who wrote Hamlet, and who wrote Hamlet first", "who wrote Macbeth or Hamlet", "問い、水の沸点は何度ですか？答えは百度", "请问世界上最高的山峰，在哪里", "水 何"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.item_words, r.tiled_words) for r in found) == [(0, 1, 3, 3), (0, 2, 3, 3), (2, 3, 10, 10), (3, 4, 12, 8)]


def test_empty_corpus(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.find_duplicates(none).count() == 0
    assert repeated_windows.remove_repeats(none).count() == 0


def greedy_tiles(text, item, least):
    """Lengths of the tiles of two word lists, by comparing every pair of places each time."""
    text, item, lengths = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                k = 0
                while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < least:
            return lengths
        lengths.append(k)
        # Taken words equal nothing, not even each other.
        text[i : i + k] = [object() for _ in range(k)]
        item[j : j + k] = [object() for _ in range(k)]


def test_leaks_equal_plain_tiling(spark):
    rng = random.Random(5)
    # Few different words, so that runs repeat and overlap.
    texts = [[rng.choice("abc"[: 1 + i % 3]) for _ in range(rng.randint(0, 60))] for i in range(40)]
    items = [[rng.choice("abc"[: 1 + i % 3]) for _ in range(rng.randint(5, 30))] for i in range(12)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.item_words, r.tiled_words, r.n_tiles, r.longest_tile) for r in decontamination.find_leaks(docs, benchmark).collect())
    want = []
    for i in [*range(len(texts)), 3]:
        for j, item in enumerate(items):
            lengths = greedy_tiles(texts[i], item, 5)
            if 2 * sum(lengths) >= len(item):
                want.append((i, j, len(item), sum(lengths), len(lengths), max(lengths)))
    assert found == sorted(want) and want


def test_leaks_in_a_million_repeated_words(spark):
    docs = spark.createDataFrame([(1, "so " * 1_000_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "so " * 200), (2, "so " * 150 + "what " * 50)], "item_id long, text string")
    start = time.monotonic()
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.item_id, r.tiled_words) for r in found) == [(1, 200), (2, 150)]
    assert time.monotonic() - start < 60
