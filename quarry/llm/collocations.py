"""Phrases whose words stand together more often than chance: fixed expressions, names, repeated wording.

Phrases are counted in stripes: every prefix of one to four words has a counter of
the words that follow it.  A task adds up the stripes of its texts, Spark gathers
the stripes of a prefix and merges them word by word.  The merged stripes give how
often a phrase stands in the texts (an entry), how often its beginning does (the
entry it has in a shorter stripe), and whether a longer phrase always goes with it
(the largest entry of its own stripe).

Words are counted first.  A prefix and a next word only enter a stripe if the
phrases of one word less that they hold are frequent: these are marked in a bitmap
of fixed size.  Where it marks too many, work is lost and no phrase.

Defined results: a null or empty text has no words, a null language is ``und``, and
repeated rows count each.  Columns other than ``text`` and ``lang`` don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bitmap import Bitmap, marked
from quarry.llm.blocks import mixed, segment_hashes, text_blocks, word_spans
from quarry.llm.keys import stored
from quarry.sources import read_table

#: Times that a phrase must stand in the texts of its language.
FREQUENT = 100
LONGEST = 5
#: Phrases reported for each language.
TOP = 2000

#: Phrases that a task adds up at a time.
GATHERED = 1 << 21
#: A prefix that begins more than this share of all words has its stripe cut into parts, by next word.
HOT_SHARE, HOT_PARTS = 1 / 1000, 64

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_SPACES = np.isin(np.arange(256), [32, 9])


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mixed(phrases * np.uint64(0xA0761D6478BD642F) + words)


def _words(data: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of lower-case words by language, their starts, ends and texts, and whether the next one follows in the piece."""
    ends_piece = _BREAKS[data]
    starts, ends, owner = word_spans(~(ends_piece | _SPACES[data]), offsets)
    breaks = np.concatenate(([0], np.cumsum(ends_piece)))
    goes_on = np.zeros(len(starts), bool)
    goes_on[:-1] = (owner[1:] == owner[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
    return mixed(segment_hashes(data, starts, ends) + language[owner]), starts, ends, owner, goes_on


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].to_numpy(zero_copy_only=False).view(np.uint64)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts in a block, and a row without a word for the count of all words of a language."""
    for batch in batches:
        names = batch["lang"]
        for row, data, offsets in text_blocks(batch["text"], 1 << 20):
            data = _lower(data)
            hashes, starts, ends, owner, _ = _words(data, offsets, _languages(batch)[row:])
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[start:end] for start, end in zip(starts[first].tolist(), ends[first].tolist())]
            texts, totals = np.unique(owner, return_counts=True)
            langs = names.take(pa.array(row + np.concatenate((owner[first], texts)), pa.int64()))
            ids = np.concatenate((hashes[first], np.zeros(len(texts), np.uint64))).view(np.int64)
            columns = [langs, pa.array([*words, *[None] * len(texts)], pa.binary()), pa.array(ids)]
            columns.append(pa.array(np.concatenate((counts, totals)), pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "id", "n"])


def _stripes(prefixes: np.ndarray, words: np.ndarray, hot: np.ndarray, parts: int) -> pa.RecordBatch:
    """The counters of next words by prefix, from the two hashes of every phrase; a row holds those of one part."""
    spread = np.where(np.isin(prefixes, hot), words % np.uint64(HOT_PARTS), np.uint64(0))
    part = (mixed(prefixes + spread) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((words, prefixes, part))
    prefixes, part, words = prefixes[order], part[order], words[order]
    row, stripe = np.ones((2, len(order)), bool)
    row[1:] = part[1:] != part[:-1]
    stripe[1:] = row[1:] | (prefixes[1:] != prefixes[:-1])
    entry = stripe.copy()
    entry[1:] |= words[1:] != words[:-1]
    rows, stripes, entries = map(np.flatnonzero, (row, stripe, entry))
    counts = np.diff(np.append(entries, len(order)))
    within = lambda outer, inner: pa.array(np.append(np.searchsorted(inner, outer), len(inner)), pa.int32())
    followed = within(stripes, entries)
    counters = [pa.ListArray.from_arrays(followed, pa.array(values, pa.int64())) for values in (words[entries].view(np.int64), counts)]
    held = pa.StructArray.from_arrays([pa.array(prefixes[stripes].view(np.int64)), *counters], names=["prefix", "next", "n"])
    return pa.RecordBatch.from_arrays([pa.array(part[rows]), pa.ListArray.from_arrays(within(rows, stripes), held)], names=["part", "stripes"])


def gathered_stripes(texts: DataFrame, length: int, frequent: Bitmap, hot: np.ndarray) -> DataFrame:
    """(part, stripes): stripes of the phrases of ``length`` words whose two shorter phrases are marked.

    Stripes travel together with the others of their part.  There are a few parts
    for each shuffle partition, so they grow in number with the cluster.
    """
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], 1 << 20):
                words, *_, goes_on = _words(_lower(data), offsets, _languages(batch)[row:])
                # Hashes of the phrases of one word less, and where they end in the same piece as they begin.
                phrases, whole = words, np.ones(len(words), bool)
                for more in range(1, length - 1):
                    phrases = _extended(phrases[:-1], words[more:])
                    whole = whole[:-1] & goes_on[more - 1 : len(words) - 1]
                likely = frequent.marks(phrases) & whole
                at = np.flatnonzero(likely[:-1] & likely[1:] & goes_on[length - 2 : len(words) - 1])
                held.append((phrases[at], words[at + length - 1]))
                size += len(at)
                if size >= GATHERED:
                    yield _stripes(*map(np.concatenate, zip(*held)), hot, parts)
                    held, size = [], 0
        if size:
            yield _stripes(*map(np.concatenate, zip(*held)), hot, parts)

    return texts.select("text", "code").mapInArrow(gathered, "part int, stripes array<struct<prefix: long, next: array<long>, n: array<long>>>")


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merged entries with the hash of their whole phrase."""
    for batch in batches:
        prefix, word = (batch[name].to_numpy().view(np.uint64) for name in ("prefix", "next"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_extended(prefix, word).view(np.int64))], names=[*batch.schema.names, "id"])


def merged_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """(prefix, next, n, id) of the phrases that stand at least ``least`` times, all stripes of a prefix added up."""
    named = lambda prefix: lambda word, n: F.struct(prefix.alias("prefix"), word.alias("next"), n.alias("n"))
    entries = F.flatten(F.transform("stripes", lambda stripe: F.zip_with(stripe["next"], stripe["n"], named(stripe["prefix"]))))
    entries = stripes.repartition("part").select("part", F.explode(entries).alias("entry")).select("part", "entry.*")
    merged = entries.groupBy("part", "prefix", "next").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") >= least).select("prefix", "next", "n").mapInArrow(_named, "prefix long, next long, n long, id long")


def frequent_phrases(spark: SparkSession, documents: DataFrame, least: int = FREQUENT, longest: int = LONGEST) -> list[DataFrame]:
    """The phrases of 1, 2, ... words that stand at least ``least`` times in their language, a table for each length.

    Columns: lang, id, words, n, total (all words of the language), firsts and
    rests (how often the first 1, 2, ... words stand, and what follows them), and
    the ids of the phrases without their last and without their first word.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang")).withColumn("code", F.xxhash64("lang"))
    counts = texts.mapInArrow(_counted_words, "lang string, word binary, id long, n long")
    counts = counts.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least))
    counts = stored(spark, counts.withColumn("word", F.col("word").cast("string")), "phrases/words")
    totals = counts.where("word IS NULL").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<long>")
    phrases = counts.where("word IS NOT NULL").join(totals, "lang").select(
        "lang", "id", F.array("word").alias("words"), "n", "total", none.alias("firsts"), none.alias("rests"),
        F.lit(None).cast("long").alias("prefix"), F.lit(None).cast("long").alias("rest"),
    )
    levels = [stored(spark, phrases, "phrases/1")]
    words = levels[0].select(F.col("id").alias("next"), F.col("words")[0].alias("word"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    for length in range(2, longest + 1):
        shorter = levels[-1]
        # At most 1 / HOT_SHARE prefixes can have this share.
        hot = shorter.where(F.col("n") > everything * HOT_SHARE).select("id").collect()
        hot = np.array([row.id for row in hot], np.int64).view(np.uint64)
        merged = merged_stripes(gathered_stripes(texts, length, marked(shorter, "id"), hot), least)
        merged = stored(spark, merged, f"phrases/stripes_{length}")
        begun = shorter.select(
            F.col("id").alias("prefix"), "lang", "words", "total", F.concat("firsts", F.array("n")).alias("firsts")
        )
        found = merged.join(begun, "prefix").join(words, "next").withColumn("words", F.concat("words", F.array("word")))
        found = stored(spark, found.withColumn("ending", F.slice("words", 2, length - 1)), f"phrases/begun_{length}")
        endings = shorter.select(
            "lang", F.col("words").alias("ending"), F.col("id").alias("rest"), F.concat(F.array("n"), "rests").alias("rests")
        )
        levels.append(stored(spark, found.join(endings, ["lang", "ending"]).select(*shorter.columns), f"phrases/{length}"))
    return levels


def lowest_cut() -> F.Column:
    """Score, place, and the counts of both sides of the cut of a phrase that scores lowest, the first of equals.

    The score is 1000 times how much more often the phrase stands than its sides
    would by chance, rounded down.  Decimals keep it exact beyond 64 bits.
    """
    exact = lambda value: value.cast("decimal(17,0)")
    whole = exact(F.col("n")) * exact(F.col("total")) * F.lit(1000).cast("decimal(4,0)")

    def cut(first: F.Column, at: F.Column) -> F.Column:
        rest = F.get("rests", at)
        score = F.call_function("div", whole, exact(first) * exact(rest))
        return F.struct(score.alias("score"), at.alias("at"), first.alias("l"), rest.alias("r"))

    return F.array_min(F.transform("firsts", cut))


def collocations(
    spark: SparkSession, documents: DataFrame, least: int = FREQUENT, longest: int = LONGEST, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they stand together than apart.

    A phrase inside a longer one that stands as often is left out.  Columns: lang,
    rank, phrase, a (how often it stands), l and r (the same for both sides of its
    weakest cut), n (all words of the language) and score.
    """
    levels = frequent_phrases(spark, documents, least, longest)[1:]
    kept = []
    for phrases, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            # A phrase within a much longer one is also within those between.
            within = longer.select(F.explode(F.array("prefix", "rest")).alias("id"), F.col("n").alias("most"))
            within = within.groupBy("id").agg(F.max("most").alias("most"))
            phrases = phrases.join(within, "id", "left").where(F.coalesce("most", F.lit(0)) < F.col("n"))
        kept.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), "n", "total", lowest_cut().alias("cut")))
    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)
    found = found.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_at(spark: SparkSession, root: str) -> DataFrame:
    return collocations(spark, read_table(spark, root, "documents"))
