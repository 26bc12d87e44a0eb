"""Phrase counts and scores against counting every phrase one by one."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sensorlake.llm import collocations

WORDS = ["the", "The", "of", "new", "york", "city", "é", "日本", "a_b", "x'", "#", "-"]
GAPS = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]


def made_up(count, seed):
    """Invented texts with a few fixed phrases among random words."""
    draw = random.Random(seed)
    fixed = ["new york city hall park", "rio de janeiro", "new york city"]
    return ["".join(draw.choice([*WORDS, *fixed, f"w{draw.randrange(300)}"]) + draw.choice(GAPS) for _ in range(draw.randint(0, 60))) for _ in range(count)]


def by_hand(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words)) for k in range(1, longest + 1) if i + k <= len(words))
    result = []
    for lang, found in counts.items():
        kept = {p: n for p, n in found.items() if " " in p and n >= least}
        ranked = []
        for phrase, a in kept.items():
            if any(f" {phrase} " in f" {q} " and q != phrase and b >= a for q, b in kept.items()):
                continue
            words = phrase.split(" ")
            cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least, longest, top", [(3, 5, 1000), (8, 5, 20), (2, 3, 1000)])
def test_collocations(spark, least, longest, top):
    draw = random.Random(least)
    rows = [(draw.choice(["en", "en", "de", None, "und"]), text) for text in [None, "", " . ", "one", *made_up(250, least)]]
    rows += rows[:40]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    got = sorted(tuple(r) for r in collocations.find_collocations(docs, least, longest, top).collect())
    want = by_hand(rows, least, longest, top)
    assert len(want) > 20
    assert got == want


def test_counts_past_64_bits(spark):
    """Products of counts of large corpora keep all digits."""
    row = spark.sql("select (1000 * cast(9000000000007 as decimal(38,0)) * 9000000000000011) div (cast(9000000000009 as decimal(38,0)) * 9000000000013) s").first()
    assert row.s == 1000 * 9000000000007 * 9000000000000011 // (9000000000009 * 9000000000013)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
