"""Runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words that are equal to those one period further on, for at
least four periods and six words, as long as it can be.  Periods are looked for
octave by octave: 1, 2 to 3, 4 to 7 words and so on.

1. In each octave a text has boundaries, one every shortest period.  A run holds a
   boundary whose next words stand again within the next octave of words.  Only
   texts with such a boundary go on.
2. For every octave they are exploded into overlapping tiles around these
   boundaries.  Spark deals the tiles to all tasks, so a long text is not one task.
3. A tile is solved by itself: at the distances that its boundaries repeat, the words
   are followed to both sides for as long as they are equal (the values at these
   distances of Z-functions that start at a boundary).
4. The pieces of runs found are shuffled by text and period and stitched where they
   overlap by a period or more; different runs of one period never do.

Defined results: a null or empty text has no words and no runs.  Repeated rows are
handled one by one.  Columns other than ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import mixed, segment_hashes, spans_of, text_blocks, word_spans
from quarry.llm.keys import KEY, with_key

#: How often a run has its period, and how many words it has, at least.
TIMES = 4
LEAST = 6
#: Words from the start of one tile to that of the next, at least.
TILE = 1 << 14
#: Texts whose words are joined at a time.
ROWS = 1000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeated_boundaries(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shortest period, boundaries, distances) for every octave of periods in texts of up to ``longest`` words.

    A boundary is given with the least distance within the octave at which its next
    words, twice the shortest period, stand again.  For each boundary in the
    first part of a run this is the run's period: two different periods of so
    long a stretch would have a common divisor as period.
    """
    ahead, octave = mixed(words.astype(np.uint64)), 1
    while octave * TIMES <= longest:
        # Hashes of the next two octaves of words, from two halves.
        if len(ahead) <= octave:
            return
        ahead = mixed(ahead[:-octave] * np.uint64(0xA0761D6478BD642F) + ahead[octave:])
        rows = len(ahead) // octave - 1
        if rows > 0:
            same = ahead[octave : (rows + 1) * octave].reshape(rows, octave) == ahead[: rows * octave : octave, None]
            hit = np.flatnonzero(same.any(axis=1))
            if len(hit):
                yield octave, hit * octave, octave + same[hit].argmax(axis=1)
        # The last whole block may be cut short.
        left = ahead[(rows + 1) * octave :] if rows >= 0 else ahead[:0]
        if len(left) and rows >= 0:
            same = np.flatnonzero(left == ahead[rows * octave])
            if len(same):
                yield octave, np.array([rows * octave]), np.array([octave + same[0]])
        octave *= 2


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, unlike in different texts, and the number of each word's text."""
    starts, ends, owner = word_spans(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)
    return mixed(segment_hashes(data, starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner


def _repeating(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the texts of a block in which any boundary repeats."""
    words, owner = _words(data, offsets)
    longest = int(np.bincount(owner).max(initial=0))
    found = [owner[at] for _, at, _ in repeated_boundaries(words, longest)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that repeat no boundary with their words joined by single spaces, and the others as they are."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            repeats = np.zeros(len(part), bool)
            for row, data, offsets in text_blocks(part["text"]):
                repeats[row + _repeating(data, offsets)] = True
            words = [text.as_py().encode().split() for text in part["text"]]
            joined = [None if own else b" ".join(held).decode() for own, held in zip(repeats, words)]
            columns = [part["doc_id"], *(part[name] for name in KEY), part["text"], pa.array(list(map(len, words)), pa.int64())]
            columns.append(pa.array(joined, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *KEY, "text", "n_words", "collapsed"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiles around the repeated boundaries of every text, their words as numbers."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            for text in _repeating(data, offsets).tolist():
                words, _ = _words(data[offsets[text] : offsets[text + 1]], np.array([0, offsets[text + 1] - offsets[text]]))
                key = [batch[name][row + text].as_py() for name in KEY]
                tiles = list(_tiles_of(words))
                if tiles:
                    columns = [*([value] * len(tiles) for value in key), *map(list, zip(*tiles))]
                    kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.binary()]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=[*KEY, "start", "periods", "words"])


def _tiles_of(words: np.ndarray) -> Iterator[tuple[int, list[int], bytes]]:
    """(first word, periods to look at, words) of the tiles of one text."""
    numbers = np.unique(words, return_inverse=True)[1].astype(np.int32)
    for octave, at, distances in repeated_boundaries(words, len(words)):
        # Every stretch of this length lies whole in one tile.
        reach = 2 * TIMES * octave
        step = max(TILE, 4 * reach)
        for tile in np.unique(np.maximum(np.concatenate((at, at - reach)), 0) // step).tolist():
            first, end = tile * step, (tile + 1) * step + reach
            periods = np.unique(distances[(at >= first) & (at < end)]).tolist()
            yield first, periods, numbers[first:end].tobytes()


def runs_in_tile(words: np.ndarray, periods: list[int]) -> list[tuple[int, int, int]]:
    """(start, end, period) of the stretches that have one of ``periods`` as least period, at least four times."""
    found = []
    for period in periods:
        starts, ends = spans_of(words[:-period] == words[period:])
        long = ends - starts >= (TIMES - 1) * period
        for start, end in zip(starts[long].tolist(), (ends[long] + period).tolist()):
            # A shorter period would divide this one.
            parts = [period // by for by in range(2, period + 1) if period % by == 0]
            first = words[start : start + 2 * period]
            if not any(np.array_equal(first[:-part], first[part:]) for part in parts):
                found.append((start, end, period))
    return found


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, start, periods, words in zip(*(column.to_pylist() for column in batch.columns)):
            for first, end, period in runs_in_tile(np.frombuffer(words, np.int32), periods):
                rows.append((doc, text, period, start + first, start + end))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[*KEY, "period", "start", "end"])


def _stitched(pieces: DataFrame) -> DataFrame:
    """(_doc, _hash, runs): the pieces of each text and period joined where they overlap by a period or more."""
    order = Window.partitionBy(*KEY, "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True))
    numbered = pieces.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(order))
    runs = numbered.groupBy(*KEY, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.withColumn("length", F.col("end") - F.col("start")).where(F.col("length") >= LEAST)
    return runs.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that a run repeats: all of a run after its first period."""
    for batch in batches:
        kept = []
        for text, runs in zip(batch["text"], batch["runs"]):
            words = text.as_py().encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]).decode())
        columns = [batch["doc_id"], batch["n_words"], batch["runs"], pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed), one row per input row.

    ``runs`` holds start, length and period of every run in words, by start and
    period.  ``collapsed`` has the words that no run repeats, with single spaces.
    """
    rows = with_key(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    tiles = rows.select(*KEY, "text").mapInArrow(_tiles, "_doc long, _hash long, start long, periods array<long>, words binary")
    tiles = tiles.repartition(*KEY, "start", "periods")
    runs = _stitched(tiles.mapInArrow(_solved, "_doc long, _hash long, period long, start long, end long"))

    joined = rows.mapInArrow(_joined, f"doc_id {kind}, _doc long, _hash long, text string, n_words long, collapsed string")
    none = F.array().cast(RUNS)
    repeating = joined.where("collapsed IS NULL").drop("collapsed").join(runs, KEY, "left")
    repeating = repeating.select("doc_id", "text", "n_words", F.coalesce("runs", none).alias("runs"))
    repeating = repeating.mapInArrow(_collapsed, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")
    others = joined.where("collapsed IS NOT NULL").select("doc_id", "n_words", none.alias("runs"), "collapsed")
    return others.unionByName(repeating)


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length for its period; equals go by start, then period.
    """
    collapsed = collapse_runs(documents)
    # a before b if a.length / a.period > b.length / b.period; the products of word numbers stay far below 64 bits.
    best = F.reduce(
        "runs",
        F.lit(None).cast(RUNS[6:-1]),
        lambda a, b: F.when(a.isNotNull() & (a["length"] * b["period"] >= b["length"] * a["period"]), a).otherwise(b),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
