"""Quality rules for documents, with repetition measured on a suffix array.

The words of each text are put in suffix order.  Where neighbours in that
order share a prefix, the text repeats it; the longest shared prefix on either
side is the longest repeat starting at that word.  The union of all repeats
gives the repeated share of the text, and the longest one its longest repeat.

Defined results: a null or empty text has no words and fails the base rule.
Repeated rows are judged one by one.  Other columns of the input do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import mixed, segment_hashes, text_blocks, word_spans
from quarry.sources import read_table

#: Shortest repeat that counts, in words.
MIN_REPEAT = 8
MIN_WORDS = 20
#: Largest share of the words that may lie in repeats.
MAX_REPEATED = 0.3
#: Longest passage, in words, that a text may hold twice.
MAX_LONGEST = 200

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
)


def _refined(rank: np.ndarray, ties: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order tied suffixes by the rank of what follows after ``depth`` words; return ranks and what is still tied.

    A suffix's rank is the place where its group begins in suffix order, so
    groups can be split without touching the others.
    """
    count = len(rank)
    follows = np.append(rank + 1, 0)[np.minimum(ties + depth, count)]
    keys = rank[ties] * (count + 2) + follows
    order = np.argsort(keys)
    keys, ties = keys[order], ties[order]
    old = rank[ties]
    places = np.arange(len(ties))
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
    group = np.concatenate(([True], old[1:] != old[:-1]))
    begin = np.maximum.accumulate(np.where(fresh, places, 0))
    out = rank.copy()
    out[ties] = old + begin - np.maximum.accumulate(np.where(group, places, 0))
    alone = fresh & np.append(fresh[1:], True)
    return out, ties[~alone]


def longest_repeats(words: np.ndarray, texts: np.ndarray, least: int = MIN_REPEAT) -> np.ndarray:
    """For every word, how many words starting there also start elsewhere in the same text; 0 below ``least``.

    ``words`` are word hashes of several texts in a row and ``texts`` the text
    number of each.  Suffixes are sorted by doubling prefixes, only while they
    are tied; the ranks of each step then give the shared prefix of neighbours.
    """
    found = np.zeros(len(words), np.int64)
    if len(words) < 2:
        return found
    # Words of different texts never match, so a shared prefix ends with its text.
    keys = mixed(words + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    fresh = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(words)), 0))
    ties = order[~(fresh & np.append(fresh[1:], True))]
    levels, depth, candidates = [rank], 1, None
    while len(ties):
        if depth * 2 > least and candidates is None:
            candidates = ties
        rank, ties = _refined(rank, ties, depth)
        levels.append(rank)
        depth *= 2
    if candidates is None:
        return found
    order = candidates[np.argsort(rank[candidates])]
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], [-1, -2])
        same = ranks[np.minimum(left + shared, len(words))] == ranks[np.minimum(right + shared, len(words) + 1)]
        same &= (left + shared < len(words)) & (right + shared < len(words))
        shared += same.astype(np.int64) << level
    shared[shared < least] = 0
    np.maximum.at(found, left, shared)
    np.maximum.at(found, right, shared)
    return found


def _measured(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends, owner = word_spans(~space, offsets)
    count = np.bincount(owner, minlength=texts)

    def per_text(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    chars = per_text(~space & ((data & 0xC0) != 0x80))
    symbols = per_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)))

    # Lines end at each line break and at the end of their text.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((breaks, offsets[1:])))
    line_text = np.sort(np.concatenate((np.arange(texts), np.searchsorted(offsets, breaks, "right") - 1)))
    words_before = np.searchsorted(starts, line_starts)
    held = np.searchsorted(starts, line_ends) > words_before
    lines = segment_hashes(data, line_starts[held], line_ends[held])
    line_text = line_text[held]
    distinct = np.unique(mixed(lines + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    repeated = np.bincount(line_text, minlength=texts) - np.bincount(line_text[distinct[1]], minlength=texts)

    repeats = longest_repeats(segment_hashes(data, starts, ends), owner)
    depth = np.zeros(len(starts) + 1, np.int64)
    at = np.flatnonzero(repeats)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + repeats[at], -1)
    covered = np.bincount(owner[np.cumsum(depth[:-1]) > 0], minlength=texts)
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, owner[at], repeats[at])
    return [count, chars, symbols, repeated, covered, longest]


def measure_quality(documents: DataFrame) -> DataFrame:
    """``documents`` with the measures of each ``text``, one row per input row; columns named like a measure are replaced.

    Columns added: n_words, word_chars (code points in words), n_symbols
    (``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in repeats of 8 words or more) and longest_repeat.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    kept = [name for name in documents.columns if name not in names]
    schema = documents.select(*kept).schema
    for name in names:
        schema = schema.add(name, "long")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [_measured(data, offsets) for _, data, offsets in text_blocks(batch["text"])]
            columns = [np.concatenate(parts).astype(np.int64) for parts in zip(*blocks)] or [np.zeros(0, np.int64)] * 6
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names=[*kept, *names])

    return documents.select(*kept).mapInArrow(measured, schema)


def base_failed() -> F.Column:
    """Too few words, or over 30 % of the words in repeated 8-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def accepted() -> F.Column:
    """The verdict: the base rule holds, and neither the repeated share nor the longest repeat is too large."""
    return (
        ~base_failed()
        & (F.col("n_repeat_words") <= MAX_REPEATED * F.col("n_words"))
        & (F.col("longest_repeat") <= MAX_LONGEST)
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    names = documents.columns
    # Columns of the documents may have the names of measures.
    rows = documents.select("text", F.struct(*(name for name in names if name != "text")).alias("_row"))
    kept = measure_quality(rows).where(accepted())
    return kept.select(*(F.col(name) if name == "text" else F.col("_row")[name].alias(name) for name in names))


def document_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    measured = measure_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "longest_repeat",
        base_failed().alias("base_failed"),
        accepted().alias("kept"),
    )
