"""Licence notices in texts, found with one suffix automaton of all known wordings.

The automaton accepts every run of words of every template.  A text streams
through it word by word; its state says how many of the last words stand
together in some template (the matching statistic).  Where a long match ends,
the places it has in the templates are noted, and matches of one template that
follow each other in both orders are chained into a covered span, less the
words inserted between them.  Full licence texts are cut into paragraphs, each
a template, so a quoted part is found too.  Only stretches whose every few
words stand together in some template are streamed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm import textarrays as ta

# Phrases that name a licence wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wordings of common notices and their labels; full texts are in the folder licence_texts.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "licensed under the gnu lesser general public license version 3": "lgpl-3",
    "licensed under the gnu lesser general public license version 2 1": "lgpl-2.1",
    "licensed under the gnu affero general public license version 3": "agpl-3",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
LEAST_MATCH = 3
COVERAGE = 0.8
# Shorter paragraphs of a longer text are headings and the like.
PARAGRAPH_WORDS = 10


class Automaton:
    """A generalised suffix automaton of word sequences."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        whole: dict[int, list[int]] = {}
        for number, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.places[last].add((number, end))
            whole.setdefault(last, []).append(number)
        # Templates that end where a state does, the longest first; a shorter one is found over suffix links.
        self.endings: list[list[int]] = [[] for _ in self.length]
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.endings[state] = whole.get(state, []) + self.endings[self.link[state]]
        # A state's runs also end wherever the runs that extend them to the left do.
        for state in sorted(range(1, len(self.length)), key=lambda s: -self.length[s]):
            self.places[self.link[state]] |= self.places[state]

    def _new(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(dict(after))
        self.length.append(length)
        self.link.append(link)
        self.places.append(set())
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the runs ending in ``word`` that follow ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.next[target], self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: how many were read, the state, and the length matched so far."""
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length


def chain(matches: list[tuple[int, int, int]], size: int) -> tuple[int, list[tuple[int, int, int]]]:
    """Spans of a text that follow a template of ``size`` words; matches are (end in text, end in template, length).

    A span counts the template's words that its matches cover in order, less
    the words inserted between them.  Returns the best count, and all spans
    apart from each other that reach ``COVERAGE`` as (start, end, count).
    """
    best: list[tuple[int, int]] = []
    for i, (end, place, length) in enumerate(matches):
        top = (length, length - end)
        for j in range(i - 1, -1, -1):
            if matches[j][0] < end - 2 * size:
                break
            # Matches may overlap; only what lies beyond the earlier one counts.
            new = min(length, end - matches[j][0], place - matches[j][1])
            if new > 0:
                inserted = end - matches[j][0] - new
                top = max(top, (best[j][0] + new - inserted, best[j][1]))
        best.append(top)
    spans: list[tuple[int, int, int]] = []
    for count, start, end in sorted(((c, -s, m[0]) for (c, s), m in zip(best, matches) if c >= COVERAGE * size), key=lambda x: (-x[0], x[2])):
        if all(end <= a or start >= b for a, b, _ in spans):
            spans.append((start, end, count))
    return max((count for count, _ in best), default=0), spans


def known_templates() -> list[tuple[str, str]]:
    """Labels and texts of the notices and full licences that come with this package."""
    texts = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return [*((label, notice) for notice, label in NOTICES.items()), *((path.stem, path.read_text()) for path in texts)]


class _Templates:
    """Phrases and paragraphs in the forms that a scan needs."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        labels: dict[tuple[int, ...], set[str]] = {}
        for label, text in templates:
            parts = [text, *re.split(r"\n\s*\n", text)]
            found = ta.words(ta.Texts.of(pa.array(parts)), ta.ALNUM, lower=True)
            runs = [tuple(found.hashes[a:b].tolist()) for a, b in zip(found.offsets[:-1], found.offsets[1:])]
            for run in [r for r in runs[1:] if len(r) >= PARAGRAPH_WORDS] or [r for r in runs[:1] if r]:
                labels.setdefault(run, set()).add(label)
        phrases = ta.words(ta.Texts.of(pa.array(list(PHRASES))), ta.ALNUM, lower=True)
        runs = [*(tuple(phrases.hashes[a:b].tolist()) for a, b in zip(phrases.offsets[:-1], phrases.offsets[1:])), *labels]
        self.labels = [*({label} for label in PHRASES.values()), *labels.values()]
        self.sizes = [len(r) for r in runs]
        self.least = min(LEAST_MATCH, *self.sizes)
        offsets = np.r_[0, np.cumsum(self.sizes)]
        hashes = np.array([h for r in runs for h in r], np.uint64)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        self.grams = np.unique(ta.windows(ta.Words(hashes, offsets[:0], offsets[:0], offsets), self.least)[0])
        self.rough = np.zeros(1 << 20, bool)
        self.rough[self.grams & np.uint64(0xFFFFF)] = True
        self.automaton = Automaton([codes[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])])
        # For each state, the phrases that end there, and the places of its runs in templates.
        self.phrases = [[n for n in endings if n < len(PHRASES)] for endings in self.automaton.endings]
        self.places = [[(n, end) for n, end in places if n >= len(PHRASES)] for places in self.automaton.places]

    def stretches(self, found: ta.Words) -> Iterator[tuple[int, list[int]]]:
        """First word and word codes of each stretch in which all runs of ``least`` words are known."""
        grams, at = ta.windows(found, self.least)
        maybe = self.rough[grams & np.uint64(0xFFFFF)]
        grams, at = grams[maybe], at[maybe]
        at = at[self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams]
        if len(at):
            breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(found.text_of()[at]) != 0)) + 1
            for low, high in zip(at[np.r_[0, breaks]].tolist(), (at[np.r_[breaks - 1, len(at) - 1]] + self.least).tolist()):
                yield low, np.searchsorted(self.vocabulary, found.hashes[low:high]).tolist()


@lru_cache(maxsize=4)
def _prepared(templates: tuple[tuple[str, str], ...]) -> _Templates:
    """Kept for the life of the Python worker."""
    return _Templates(templates)


def _labels(spans: list[tuple[int, int, int, int]], labels: list[set[str]]) -> list[tuple[int, int, int, str]]:
    """Spans with labels, from (start, end, count, template).

    Of licences with like wordings, the one that fits a span best is named, and
    where they share paragraphs, the one that has all the paragraphs quoted.
    """
    spans = [s for s in spans if not any(t[2] > s[2] and 2 * (min(s[1], t[1]) - max(s[0], t[0])) > s[1] - s[0] for t in spans)]
    held: dict[str, set[tuple[int, int]]] = {}
    for start, end, _, n in spans:
        for label in labels[n]:
            held.setdefault(label, set()).add((start, end))
    named = {label for label, own in held.items() if not any(own < other for other in held.values())}
    return [(start, end, n, label) for start, end, _, n in spans for label in labels[n] & named]


def _scan(templates: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _prepared(templates)
        sizes, labels = known.sizes, known.labels
        for block in ta.blocks(batches):
            found = ta.words(ta.Texts.of(block.column("text")), ta.ALNUM, lower=True)
            text_of = found.text_of()
            base: dict[int, list[tuple[int, int]]] = {}
            matches: dict[int, dict[int, list[tuple[int, int, int]]]] = {}
            for low, codes in known.stretches(found):
                doc = int(text_of[low])
                first = low - int(found.offsets[doc])
                steps = list(known.automaton.matches(codes))
                for i, (read, state, length) in enumerate(steps):
                    for n in known.phrases[state]:
                        if length >= sizes[n]:
                            base.setdefault(doc, []).append((first + read - sizes[n], n))
                    if length >= known.least and (i + 1 == len(steps) or steps[i + 1][2] != length + 1):
                        for n, end in known.places[state]:
                            matches.setdefault(doc, {}).setdefault(n, []).append((first + read, end, length))
            out = []
            for doc, count in enumerate(found.counts.tolist()):
                phrases = base.get(doc, [])
                score, spans = float(bool(phrases)), []
                for n, own in matches.get(doc, {}).items():
                    # No chain has more words than its matches.
                    if sum(length for _, _, length in own) > min(score, COVERAGE - 0.01) * sizes[n]:
                        most, good = chain(own, sizes[n])
                        score = max(score, most / sizes[n])
                        spans += [(*span, n) for span in good]
                named = _labels(spans, labels)
                quoted = {(start, end - 1, label) for start, end, _, label in named}
                quoted |= {(start, start + sizes[n] - 1, label) for start, n in phrases for label in labels[n]}
                starts = [start for start, _ in phrases]
                own_labels = {label for _, n in phrases for label in labels[n]}
                names = [",".join(sorted(x)) for x in (own_labels, own_labels | {label for *_, label in named})]
                listed = [{"first_word": a, "last_word": b, "label": label} for a, b, label in sorted(quoted)]
                out.append((count, len(starts), min(starts, default=None), max(starts, default=None), *names, score, listed))
            span = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string())])
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *arrays], names)

    return run


def scan_licences(docs: DataFrame, templates: DataFrame | Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document with the licences it names or quotes.

    ``templates`` are labels and texts of notices or full licences, as pairs or
    as a table with the columns label and text; by default those of
    ``known_templates``.

    ``n_base`` counts the places where a phrase of ``PHRASES`` stands, and
    ``first_word`` and ``last_word`` are the first and last of them, in words
    from 0, or null.  ``labels`` adds the templates of which a span covers at
    least ``COVERAGE`` of a paragraph.  ``score`` is the largest covered share
    of a paragraph, 1 where a phrase stands.  ``spans`` lists all phrases and
    covered spans with their first and last word.

    Null and empty texts name none.  Repeated rows are each scanned, and other
    columns are ignored.
    """
    if templates is None:
        templates = known_templates()
    elif isinstance(templates, DataFrame):
        templates = [(row["label"], row["text"]) for row in templates.select("label", "text").where("text is not null").toLocalIterator()]
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "spans array<struct<first_word: long, last_word: long, label: string>>"
    )
    return docs.select("doc_id", "text").mapInArrow(_scan(tuple(templates)), schema)
