"""Remove every byte that lies in a long string found more than once in the corpus.

The strings that start at each byte are put in groups by radix passes, most
significant part first, and only as deep as the threshold.  A pass compares a
longer part of the strings than the one before, and strings that are alone in
their group drop out, so each pass handles less.  What is still grouped after
the last pass is exactly the repeated strings.

Neighbouring strings travel together.  Each 200-byte string has an anchor, the
48 bytes in it with the least hash, so equal strings have equal anchors at equal
distances, and strings in a row mostly share one.

1. Runs of strings with one anchor are grouped by the anchor.  Runs whose whole
   stretch of text occurs again are settled: all of their strings repeat.
2. The other runs are cut into blocks of 8 at set distances from the anchor, and
   grouped by the 193 bytes that all strings of a block share.
3. Blocks that are neither alone nor repeated whole are grouped string by string.

A pass hands on only one of the runs or blocks that are the same.  Repeats may
overlap, and two rows with the same text are two places.

Defined results: a null text is empty; texts below the threshold lose nothing.
Only the columns doc_id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import mixed, segment_hashes, spans_of, text_blocks, window_hashes
from quarry.llm.keys import KEY, keyed_texts, stored, with_key
from quarry.sources import read_table

#: Length of the strings that must not repeat, in bytes.
THRESHOLD = 200
ANCHOR = 48
BLOCK = 8
#: Texts are handled in overlapping stretches of so many strings.
STRETCH = 1 << 20

_PLACE = np.uint64((1 << 24) - 1)

RUNS = "_doc long, _hash long, start int, length int, anchor_at int, anchor long, whole long"
BLOCKS = "_doc long, _hash long, start int, length int, part long, whole long, other long"
STRINGS = "_doc long, _hash long, start int, part long, other long"


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first string, number of strings, anchor place, anchor hash and stretch hash of every run."""
    if len(data) < THRESHOLD:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchors = window_hashes(data, ANCHOR)
    order = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    anchor = (_least(order, THRESHOLD - ANCHOR + 1) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + THRESHOLD <= offsets[text + 1]
    fresh = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))) & inside
    starts = np.flatnonzero(fresh)
    # A run ends where the next begins or where the strings of its text end.
    ends = np.minimum(np.append(starts[1:], len(anchor)), offsets[text[starts] + 1] - THRESHOLD + 1)
    stretch = segment_hashes(data, starts, ends + THRESHOLD - 1)
    return text[starts], starts, ends - starts, anchor[starts], anchors[anchor[starts]], stretch


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, shift, bytes, offsets): the block itself, or overlapping stretches of one very long text."""
    if len(data) <= STRETCH + THRESHOLD:
        yield 0, 0, data, offsets
        return
    for at in range(0, len(data) - THRESHOLD + 1, STRETCH):
        part = data[at : at + STRETCH + THRESHOLD - 1]
        yield 0, at, part, np.array([0, len(part)])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RUNS.split(", ")]
    for batch in batches:
        docs, hashes = (batch[name].to_numpy(zero_copy_only=False) for name in KEY)
        for row, data, offsets in text_blocks(batch["text"]):
            for _, shift, part, own in _stretches(data, offsets):
                text, start, length, place, anchor, whole = _anchored_runs(part, own)
                at = start - own[text] + shift
                columns = [docs[row + text], hashes[row + text]]
                columns += [values.astype(np.int32) for values in (at, length, place - start)]
                columns += [_signed(anchor.astype(np.uint64)), _signed(whole.astype(np.uint64))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(before - starts, lengths)


def _cut(text: bytes, starts: np.ndarray, lengths: np.ndarray, anchors: np.ndarray) -> list[np.ndarray]:
    """The runs of one text in blocks at set distances from their anchors."""
    data = np.frombuffer(text, np.uint8)
    first, last = (anchors - starts) // BLOCK, (anchors - starts - lengths + 1) // BLOCK
    number = _ranges(last, first - last + 1)
    run = np.repeat(np.arange(len(starts)), first - last + 1)
    low = anchors[run] - number * BLOCK - BLOCK + 1
    start = np.maximum(low, starts[run])
    end = np.minimum(low + BLOCK, starts[run] + lengths[run])
    part = segment_hashes(data, low + BLOCK - 1, low + THRESHOLD)
    whole = segment_hashes(data, start, end + THRESHOLD - 1)
    other = mixed(whole ^ window_hashes(data, THRESHOLD, 1)[start])
    return [start.astype(np.int32), (end - start).astype(np.int32), _signed(part), _signed(whole), _signed(other)]


def _strings(text: bytes, starts: np.ndarray, lengths: np.ndarray, _: np.ndarray) -> list[np.ndarray]:
    """Two hashes of every single string of the blocks of one text."""
    data = np.frombuffer(text, np.uint8)
    at = _ranges(starts, lengths)
    return [at.astype(np.int32), _signed(segment_hashes(data, at, at + THRESHOLD)), _signed(window_hashes(data, THRESHOLD, 1)[at])]


def _looked_up(texts: DataFrame, ranges: DataFrame, schema: str, cut) -> DataFrame:
    """Apply ``cut`` to each text with its ranges (start, length, anchor_at)."""
    grouped = ranges.groupBy(*KEY).agg(F.collect_list(F.struct("start", "length", "anchor_at")).alias("ranges"))
    names = [part.split()[0] for part in schema.split(", ")]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ranges = batch["ranges"][row].values
                start, length, anchor = (ranges.field(i).to_numpy().astype(np.int64) for i in range(3))
                columns = cut(batch["text"][row].as_buffer(), start, length, start + anchor)
                key = [np.full(len(columns[0]), batch[name][row].as_py()) for name in KEY]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, [*key, *columns])), names=names)

    return texts.join(grouped, KEY).select(*KEY, "text", "ranges").mapInArrow(mapped, schema)


def _sharing(spark: SparkSession, frame: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that are not alone with their values of ``columns``."""
    shared = frame.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*columns)
    return frame.join(stored(spark, shared, "repeated_digits"), columns, "left_semi")


def _passed(spark: SparkSession, frame: DataFrame, digit: str, whole: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split grouped ranges into those settled as repeated whole and those that need a deeper pass.

    The next pass gets one range of each kind in a group of several kinds; the
    one that stands for settled ranges is there for the others to meet.
    """
    place = [F.first(name).alias(name) for name in (*KEY, "start", "length", "anchor_at")]
    kinds = frame.groupBy(digit, *whole).agg(F.count(F.lit(1)).alias("_n"), *place)
    settled = _sharing(spark, frame, [digit, *whole])
    return settled.select(*KEY, "start", "length"), _sharing(spark, kinds, [digit]).select(*KEY, "start", "length", "anchor_at")


def repeated_ranges(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(_doc, _hash, start, length): ranges of places where a string starts that also starts elsewhere."""
    runs = stored(spark, _sharing(spark, texts.mapInArrow(_runs, RUNS), ["anchor"]), "repeated_runs")
    whole_runs, rest = _passed(spark, runs, "anchor", ["whole"])
    blocks = _sharing(spark, _looked_up(texts, rest, BLOCKS, _cut), ["part"]).withColumn("anchor_at", F.lit(0))
    whole_blocks, rest = _passed(spark, stored(spark, blocks, "repeated_blocks"), "part", ["whole", "other"])
    strings = stored(spark, _looked_up(texts, rest, STRINGS, _strings), "repeated_strings")
    single = _sharing(spark, strings, ["part", "other"]).select(*KEY, "start", F.lit(1).alias("length"))
    return whole_runs.unionByName(whole_blocks).unionByName(single)


def _kept(text: bytes, ranges: pa.Array | None) -> tuple[bytes, int]:
    """What is left of a text, and how many stretches were removed."""
    if ranges is None:
        return text, 0
    depth = np.zeros(len(text) + 1, np.int64)
    start, length = (ranges.field(i).to_numpy().astype(np.int64) for i in range(2))
    np.add.at(depth, start, 1)
    np.add.at(depth, start + length + THRESHOLD - 1, -1)
    removed = np.cumsum(depth[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), len(spans_of(removed)[0])


def drop_repeated_bytes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, kept (the bytes that stay, which may cut characters) and n_spans, a row per input row."""
    texts = keyed_texts(documents)
    ranges = repeated_ranges(spark, texts).groupBy(*KEY).agg(F.collect_list(F.struct("start", "length")).alias("ranges"))
    known = with_key(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    fields = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("n_spans", pa.int64())])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                text = batch["text"][row].as_py().encode()
                found = batch["ranges"][row]
                rows.append((len(text), *_kept(text, found.values if found.is_valid else None)))
            columns = list(zip(*rows)) or [[]] * 3
            arrays = [batch["doc_id"].cast(pa.int64()), *(pa.array(c, f.type) for c, f in zip(columns, list(fields)[1:]))]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    joined = known.join(ranges, KEY, "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(cleaned, "doc_id long, n_bytes long, kept binary, n_spans long")


def repeated_bytes_dropped_at(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes removed, removed stretches and a digest of what stays."""
    kept = drop_repeated_bytes(spark, read_table(spark, root, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
