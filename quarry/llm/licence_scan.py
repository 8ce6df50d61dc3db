"""Licence scan: find licence notices in texts with a suffix automaton of notice templates.

The automaton holds every run of words that occurs in any template.  Streaming
a text through it gives, at each word, the longest run ending there that some
template contains.  Long runs of one template, in template order and near each
other, are chained into a span; the share of the template that the chain covers
decides whether the notice is reported.

Most words occur in no template, so words are first mapped to template words
block by block, and only runs whose neighbouring words also stand side by side
in a template enter the automaton.

Defined results: a null or empty text has no words, no labels and score 0.
Repeated rows are scanned one by one; other columns of the input do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.blocks import segment_hashes, text_blocks, word_spans
from quarry.sources import read_table

#: Phrases whose every place is counted, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of common licence notices, lower-cased and without punctuation.
NOTICES = {
    "apache": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "released under the bsd license",
    ],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "cc-by-sa": ["licensed under cc by sa 4 0"],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}

#: Shortest run of words that takes part in a chain, and most words between two runs of a chain.
MIN_RUN = 3
MAX_GAP = 6
#: Share of a template's words that a chain must cover to be reported.
MIN_COVERED = 0.7

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long,"
    " base_labels string, labels string, score double, spans array<struct<label:string,start:int,end:int,covered:double>>"
)


class NoticeAutomaton:
    """A suffix automaton over the words of several templates."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        self.templates = [(label, text.split()) for label, texts in notices.items() for text in texts]
        self.phrases = [(label, text.split()) for text, label in phrases.items()]
        sequences = [words for _, words in self.templates + self.phrases]
        self.words = sorted({word for words in sequences for word in words})
        self.ids = {word: i for i, word in enumerate(self.words)}
        self.pairs = np.zeros((len(self.words), len(self.words)), bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: By state: for each template that holds the state's words, a place where they end.
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            state = 0
            for place, word in enumerate(words):
                if place:
                    self.pairs[self.ids[words[place - 1]], self.ids[word]] = True
                state = self._extend(state, self.ids[word])
                if number < len(self.templates):
                    self.ends[state].setdefault(number, place + 1)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, place)
        #: By state: the phrases that end wherever the state is reached, with their lengths.
        self.hits: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for label, words in self.phrases:
            state = 0
            for word in words:
                state = self.next[state][self.ids[word]]
            self.hits[state].append((len(words), label))
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.hits[state] += self.hits[self.link[state]]
        hashes = [segment_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w)]))[0] for w in self.words]
        self.order = np.argsort(np.array(hashes, np.uint64))
        self.hashes = np.array(hashes, np.uint64)[self.order]

    def _state(self, length: int, link: int, follow: dict[int, int], ends: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(ends)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the words of ``state`` and then ``word``, parted from longer ones if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]), {})
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word, self.next[state][word])
        made = self._state(self.length[state] + 1, 0, {}, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = made
            state = self.link[state]
        if state >= 0:
            self.link[made] = self._split(state, word, self.next[state][word])
        return made

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers by hash; -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def scan(self, words: list[int], start: int, places: list, runs: dict[int, list]) -> None:
        """Stream words that begin at word ``start`` of a text; add phrase places and runs by template."""
        state = length = 0
        matched = []
        for offset, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            matched.append((length, state))
            places += [(start + offset + 1 - size, label) for size, label in self.hits[state] if size <= length]
        for offset, (length, state) in enumerate(matched):
            grows = offset + 1 < len(matched) and matched[offset + 1][0] > length
            if length >= MIN_RUN and not grows:
                for number, end in self.ends[state].items():
                    runs[number].append((start + offset + 1 - length, length, end - length))

    def chains(self, runs: dict[int, list]) -> list[tuple[str, int, int, float]]:
        """Spans (label, first word, end, covered share) of templates that their runs cover well enough."""
        found = []
        for number, own in runs.items():
            label, template = self.templates[number]
            start = end = reached = covered = 0
            spans = []
            for at, length, place in sorted(own):
                fresh = max(0, max(end - at, reached - place))
                if covered and at - end <= MAX_GAP and place + length > reached and fresh < length:
                    covered += length - fresh
                else:
                    spans.append((start, end, covered))
                    start, covered = at, length
                end, reached = at + length, place + length
            spans.append((start, end, covered))
            found += [(label, a, b, c / len(template)) for a, b, c in spans if c >= MIN_COVERED * len(template)]
        return found


def _scanned(automaton: NoticeAutomaton, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    is_word = ((lower >= 48) & (lower <= 57)) | ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    starts, ends, owner = word_spans(is_word, offsets)
    count = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.concatenate(([0], np.cumsum(count)))
    words = automaton.lookup(segment_hashes(lower, starts, ends))
    joined = np.zeros(max(len(words), 1), bool)
    if len(words) > 1:
        left, right = words[:-1], words[1:]
        joined[:-1] = (left >= 0) & (right >= 0) & (owner[:-1] == owner[1:]) & automaton.pairs[left, right]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
    found: dict[int, tuple[list, dict[int, list]]] = defaultdict(lambda: ([], defaultdict(list)))
    for a, b in zip(edges[::2].tolist(), (edges[1::2] + 1).tolist()):
        text = int(owner[a])
        automaton.scan(words[a:b].tolist(), a - int(first[text]), *found[text])
    for text in range(len(offsets) - 1):
        places, runs = found.get(text, ([], {}))
        spans = automaton.chains(runs)
        base = {label for _, label in places}
        at = [place for place, _ in places]
        score = max([float(bool(places)), *(min(1.0, span[3]) for span in spans)])
        yield (
            int(count[text]),
            len(places),
            min(at, default=None),
            max(at, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | {span[0] for span in spans})),
            score,
            [dict(zip(("label", "start", "end", "covered"), span)) for span in spans],
        )


def scan_licences(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES
) -> DataFrame:
    """One row per document: word count, phrase places, labels, score and the spans of the notices found.

    Words are runs of digits, letters and characters outside ASCII, with A-Z
    lower-cased.  ``score`` is the largest covered share of a template, 1 when
    a phrase occurs.
    """
    automaton = NoticeAutomaton(phrases, notices)
    fields = pa.schema(
        [("doc_id", pa.int64())]
        + [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
        + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
        + [("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("covered", pa.float64())])))]
    )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, data, offsets in text_blocks(batch["text"]) for row in _scanned(automaton, data, offsets)]
            columns = list(zip(*rows)) or [[]] * 8
            arrays = [batch["doc_id"].cast(pa.int64())]
            arrays += [pa.array(values, field.type) for values, field in zip(columns, list(fields)[1:])]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return documents.select("doc_id", "text").mapInArrow(scanned, SCHEMA)


def licence_labels_at(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan_licences(read_table(spark, root, "documents")).drop("spans")
