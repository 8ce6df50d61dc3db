"""Find texts that share most of their word shingles, by a chosen-path join.

Each text is the set of its runs of five words.  A run of the join samples
tokens from the sets one after another, as least hashes, so that two texts pick
the same token with a probability equal to their Jaccard similarity.  Texts that
picked the same tokens share a path.  A path with few texts is compared pair by
pair; one with many is split by further tokens.  Runs are repeated until a pair
at the least similarity meets with the target probability.

Texts that are still many on the longest path are mostly versions of one text.
Such a crowd is compared in full.  Each text is kept as its difference from one
text of the crowd, which is small for versions; the common shingles of two texts
follow from their differences.  The crowd is cut into blocks, and all texts of two
blocks are compared at once, as a product of matrices.

Every pair found is checked on its whole sets, and counted once however often it
meets.  Classes are the connected components of the links.

Defined results: equal texts are one node of the join and share a class; null
and empty texts are equal.  A text of fewer than five words is one shingle.
Texts are told apart by a 64-bit hash.  Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bitmap import Bitmap, marked
from quarry.llm.blocks import mixed, segment_hashes, text_blocks, window_hashes, word_spans
from quarry.llm.keys import keyed_texts, stored
from quarry.operators.components import connected_components
from quarry.sources import read_table

WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity meets in one run with probability 0.41 on a path of four tokens; eight runs find 98 %.
RUNS = 8
#: Tokens on the path at each level of the recursion.
DEPTHS = (1, 2, 4)
#: Texts on a path that are compared pair by pair.
SMALL = 20
#: Bytes of differences in a block of a crowd, and what a text counts for besides its shingles.
BLOCK = 1 << 23
TEXT = 1 << 11
#: Shingles that are counted at once.
COLUMNS = 1024


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block's texts and the text number of each, in text order."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends, owner = word_spans(~space, offsets)
    hashes = segment_hashes(data, starts, ends)
    count = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    out = window_hashes(hashes, words)
    text = owner[: len(out)]
    inside = np.arange(len(out)) + words <= (first + count)[text]
    parts, texts = [out[inside]], [text[inside]]
    for short in range(1, words):
        own = np.flatnonzero(count == short)
        if len(own):
            parts.append(window_hashes(hashes, short)[first[own]])
            texts.append(own)
    text = np.concatenate(texts)
    order = np.argsort(text, kind="stable")
    return np.concatenate(parts)[order], text[order]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text and run, the number of its shingles and the path at every level."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1 << 62, size=(RUNS, DEPTHS[-1]), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        ids = batch["_hash"].to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch["text"]):
            found, text = shingles(data, offsets)
            if not len(found):
                continue
            at = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
            levels = np.empty((len(at), RUNS, len(DEPTHS)), np.int64)
            for run in range(RUNS):
                path = np.full(len(at), run + 1, np.uint64)
                for depth in range(DEPTHS[-1]):
                    path = mixed(path ^ np.minimum.reduceat(found * factors[run, depth], at))
                    if depth + 1 in DEPTHS:
                        levels[:, run, DEPTHS.index(depth + 1)] = path.view(np.int64)
            flat = levels.reshape(-1, len(DEPTHS))
            sizes = np.array([len(np.unique(own)) for own in np.split(found, at[1:])])
            columns = [np.repeat(ids[row + text[at]], RUNS), np.repeat(sizes, RUNS)]
            columns += [np.ascontiguousarray(flat[:, i]) for i in range(len(DEPTHS))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["id", "size", *(f"path{d}" for d in DEPTHS)])


def candidates(spark: SparkSession, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Texts, by hash, that met on some path: pairs (a, b), a < b, and members of crowds (id, crowd, earlier).

    ``earlier`` names the other meetings of a text that come before the crowd:
    two texts that share one of them are compared there.  Pairs whose sizes alone
    rule out the similarity are left out.
    """

    def alike(a: Column, b: Column) -> Column:
        return F.least(a["size"], b["size"]) / F.greatest(a["size"], b["size"]) >= similarity

    schema = "id long, size long, " + ", ".join(f"path{d} long" for d in DEPTHS)
    rows = stored(spark, texts.mapInArrow(_paths, schema).distinct(), "text_paths")
    pairs, few = [], []
    for depth in DEPTHS:
        path = f"path{depth}"
        groups = rows.groupBy(path).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
        rows = stored(spark, rows.join(stored(spark, groups, "text_path_sizes"), path), "text_groups")
        small = rows.where(F.col("texts") <= SMALL)
        few.append(small.select("id", F.col(path).alias("few"), F.lit(None).cast("long").alias("crowd")))
        first = small.groupBy(path).agg(F.collect_set(F.struct("id", "size")).alias("texts")).select("texts", F.explode("texts").alias("one"))
        later = F.filter("texts", lambda b: (b["id"] > F.col("one.id")) & alike(F.col("one"), b))
        pairs.append(first.select(F.col("one.id").alias("a"), F.explode(F.transform(later, lambda b: b["id"])).alias("b")))
        rows = rows.where(F.col("texts") > SMALL).drop("texts")
    meetings = reduce(DataFrame.unionByName, few, rows.select("id", F.lit(None).cast("long").alias("few"), F.col(path).alias("crowd")))
    meetings = meetings.groupBy("id").agg(F.collect_set("few").alias("few"), F.collect_set("crowd").alias("crowds"))
    members = meetings.select("id", "few", "crowds", F.explode("crowds").alias("crowd"))
    earlier = F.concat("few", F.filter("crowds", lambda other: other < F.col("crowd")))
    return reduce(DataFrame.unionByName, pairs).distinct(), members.select("id", "crowd", earlier.alias("earlier"))


def shingle_sets(texts: DataFrame, wanted: Bitmap) -> DataFrame:
    """(id, size, shingles) of the texts that may be wanted; equal texts once."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["_hash"].to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(wanted.marks(hashes)))
            for row, data, offsets in text_blocks(batch["text"]):
                found, text = shingles(data, offsets)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                sets = [np.unique(found[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                ids = batch["_hash"].slice(row, len(sets))
                sizes = pa.array([len(own) // 8 for own in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(sets, pa.binary())], names=["id", "size", "shingles"])

    sets = texts.select("_hash", "text").mapInArrow(sets_of, "id long, size long, shingles binary")
    return sets.groupBy("id").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only a text or only its crowd's base has, and how many of them it lacks."""
    for batch in batches:
        lacking, changes = [], []
        for own, base in zip(batch["shingles"], batch["base"]):
            own, base = (np.frombuffer(side.as_buffer(), np.uint64) for side in (own, base))
            only = np.setxor1d(own, base, assume_unique=True)
            changes.append(only.tobytes())
            # What is only in the text, less what it lacks, is what it is longer by.
            lacking.append((len(only) - len(own) + len(base)) // 2)
        columns = [*(batch[name] for name in ("id", "crowd", "earlier", "size", "base_size")), pa.array(lacking, pa.int64())]
        names = ["id", "crowd", "earlier", "size", "base_size", "lacking", "changes"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(changes, pa.binary())], names=names)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = []
        for left, right in zip(batch["left"], batch["right"]):
            one, two = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
            both = len(np.intersect1d(one, two, assume_unique=True))
            values.append(both / max(1, len(one) + len(two) - both))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(values, pa.float64())], names=["a", "b", "similarity"])


def common_counts(sets: list[np.ndarray], ones: int, others: int) -> np.ndarray:
    """How many values each of the first ``ones`` sets shares with each set from ``others`` on."""
    _, codes, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    shared = holders[codes] > 1
    codes, owner = (np.cumsum(holders > 1) - 1)[codes[shared]], owner[shared]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    out = np.zeros((ones, len(sets) - others), np.float32)
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, COLUMNS):
        low, high = np.searchsorted(codes, (first, first + COLUMNS))
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        marks[owner[low:high], codes[low:high] - first] = 1
        out += marks[:ones] @ marks[others:].T
    return out


def _block_links(table: pa.Table, similarity: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text of two blocks, or of one: its row, and the rows and similarities of later texts linked to it."""
    ones = int(np.count_nonzero(table["first"].to_numpy()))
    within = table["one"][0] == table["two"][0]
    others = 0 if within else ones
    both = common_counts([np.frombuffer(own.as_buffer(), np.uint64) for own in table["changes"]], ones, others)
    met = common_counts([np.array(own, np.int64) for own in table["earlier"].to_pylist()], ones, others)
    sizes, lacking, base = (table[name].to_numpy() for name in ("size", "lacking", "base_size"))
    for row in range(ones):
        begin = row + 1 if within else 0
        # Both have the base's shingles but for those that either lacks; what both lack was taken off twice.
        common = base[row] - lacking[row] - lacking[others + begin :] + both[row, begin:].astype(np.float64)
        shares = common / np.maximum(1, sizes[row] + sizes[others + begin :] - common)
        linked = np.flatnonzero((shares >= similarity) & (met[row, begin:] == 0))
        if len(linked):
            yield row, others + begin + linked, shares[linked]


def _block_pairs(table: pa.Table, similarity: float) -> pa.Table:
    """(a, b, similarity) of the links of :func:`_block_links`."""
    table = table.sort_by([("first", "descending")])
    ids = table["id"].to_numpy()
    parts = [(np.repeat(ids[row], len(linked)), ids[linked], shares) for row, linked, shares in _block_links(table, similarity)]
    one, two, shares = map(np.concatenate, zip(*parts)) if parts else (ids[:0], ids[:0], np.zeros(0))
    return pa.table({"a": np.minimum(one, two), "b": np.maximum(one, two), "similarity": shares})


def _block_classes(table: pa.Table, similarity: float) -> pa.Table:
    """(a, b, n_links): each linked text, one text of its component within the blocks, and its number of links there."""
    table = table.sort_by([("first", "descending")])
    ids = table["id"].to_numpy()
    component, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for row, linked, _ in _block_links(table, similarity):
        count[row] += len(linked)
        count[linked] += 1
        joined = np.unique(np.append(component[linked], component[row]))
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]
    linked = np.flatnonzero(count)
    return pa.table({"a": ids[linked], "b": ids[component[linked]], "n_links": count[linked]})


def _links(spark: SparkSession, texts: DataFrame, similarity: float) -> tuple[DataFrame, GroupedData]:
    """The links (a, b, similarity) of texts that met among few, and the blocks of crowds that are still to be compared."""
    pairs, members = candidates(spark, texts, similarity)
    pairs, members = stored(spark, pairs, "text_pairs"), stored(spark, members, "crowd_members")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("_hash")).unionByName(members.select(F.col("id").alias("_hash")))
    sets = stored(spark, shingle_sets(texts, marked(wanted, "_hash")), "text_sets")
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    joined = joined.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    checked = joined.select("a", "b", "left", "right").mapInArrow(_compared, "a long, b long, similarity double")

    bases = stored(spark, members.groupBy("crowd").agg(F.min("id").alias("id")), "crowd_bases").join(sets, "id")
    bases = stored(spark, bases.select("crowd", F.col("size").alias("base_size"), F.col("shingles").alias("base")), "crowd_base_sets")
    members = members.join(sets, "id").join(bases, "crowd").select("id", "crowd", "earlier", "size", "base_size", "shingles", "base")
    kinds = "id long, crowd long, earlier array<long>, size long, base_size long, lacking long, changes binary"
    members = stored(spark, members.mapInArrow(_differences, kinds), "crowd_differences")
    blocks = members.groupBy("crowd").agg(F.ceil(F.sum(F.octet_length("changes") + TEXT) / BLOCK).alias("blocks"))
    dealt = members.join(stored(spark, blocks, "crowd_blocks"), "crowd").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        *members.columns,
        F.least("own", "other").alias("one"),
        F.greatest("own", "other").alias("two"),
        (F.col("own") <= F.col("other")).alias("first"),
    )
    return checked.where(F.col("similarity") >= similarity), dealt.groupBy("crowd", "one", "two")


def similar_pairs(spark: SparkSession, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(a, b, similarity): pairs of different texts, by hash, whose shingle sets are similar enough."""
    links, blocks = _links(spark, texts, similarity)
    return links.unionByName(blocks.applyInArrow(lambda table: _block_pairs(table, similarity), "a long, b long, similarity double"))


def text_classes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(_hash, class, n_links) for texts that are similar to a different text."""
    links, blocks = _links(spark, keyed_texts(documents), SIMILARITY)
    links = stored(spark, links, "text_links")
    crowds = stored(spark, blocks.applyInArrow(lambda table: _block_classes(table, SIMILARITY), "a long, b long, n_links long"), "crowd_links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("n_links"))
    ends = ends.unionByName(crowds.select(F.col("a").alias("node"), "n_links"))
    degrees = ends.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(spark, links.select("a", "b").unionByName(crowds.select("a", "b"))).join(degrees, "node")
    return stored(spark, classes.select(F.col("node").alias("_hash"), F.col("component").alias("class"), "n_links"), "text_classes")


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of equal or similar texts: that of the least doc_id."""
    classes = text_classes(spark, documents)
    row = F.struct("*")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    hashed = documents.select(row.alias("_row"), order.alias("_order"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    labelled = hashed.join(classes.drop("n_links"), "_hash", "left").withColumn("class", F.coalesce("class", "_hash"))
    return labelled.groupBy("class").agg(F.min_by("_row", "_order").alias("_row")).select("_row.*")


def similar_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its class, named by the least doc_id in it, the documents in the class, and links to other texts."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    ids = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    labelled = ids.join(text_classes(spark, documents), "_hash", "left")
    labelled = labelled.select("doc_id", F.coalesce("class", "_hash").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    names = labelled.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return labelled.join(stored(spark, names, "class_names"), "class").select("doc_id", "class_id", "class_size", "n_links")
