"""How likely a text is toxic, told by gradient-boosted trees over a few dense measures of it.

1. A sample of labelled texts gives a lexicon: words, and beginnings of words, that
   stand in more of the toxic texts than of the others, weighted by how much more.
2. Each text is measured: how dense such words are, also near "you"; capitals,
   punctuation, repeated letters, and signs put into words to hide them.
3. Trees learn from the measures.  Isotonic regression on texts that they have not
   seen turns their output into a probability.

The measures a text is learnt with use the lexicon of the other half of the sample,
so that its own words don't give it away.  All texts are measured in one pass.

Defined results: a null or empty text is measured like any other.  Repeated rows are
scored one by one.  If the labels don't show both kinds of text, every score is the
share of toxic ones, 0 without labels.  Only ``doc_id`` and ``text`` are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import mixed, segment_hasher, text_blocks, word_spans
from quarry.llm.keys import stored
from quarry.sources import read_table

#: Labelled texts learnt from, about; with more labels, a sample of them by hash.
SAMPLE = 12_000
#: Terms of a lexicon, and the toxic texts that a term must stand in.
TERMS, SEEN = 20_000, 4
#: Lengths, in bytes, of the beginnings of words that can be terms.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: Weights (natural logarithms of the odds) from which a word is suspect, and a clear one.
SUSPECT, CLEAR = 1.5, 3.0
#: Words around a word in which "you" counts as near.
NEAR = 5
TREES, DEPTH = 30, 4

#: Words for the person spoken to, in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine deiner ihr euch euer "
    "tú ti contigo tuyo usted ustedes vosotros vuestro"
).split()

MEASURES = (
    "length", "weight", "heaviest", "suspect", "clear", "suspects", "clears", "near_you",
    "capitals", "shouted", "exclaimed", "asked", "signs", "hidden", "stretched",
)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


class Lexicon:
    """Weights of terms by their hashes."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        order = np.argsort(hashes)
        # A last entry above all others, so that there is always one to look at.
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.weights = np.append(weights[order], 0.0)
        # Most terms are told by the first bits of their hash.
        self.begun = np.zeros(1 << 20, bool)
        self.begun[hashes >> np.uint64(44)] = True

    def of(self, terms: np.ndarray) -> np.ndarray:
        found = np.zeros(len(terms))
        likely = np.flatnonzero(self.begun[terms >> np.uint64(44)])
        at = np.searchsorted(self.hashes, terms[likely])
        found[likely] = np.where(self.hashes[at] == terms[likely], self.weights[at], 0.0)
        return found


def _letters(data: np.ndarray) -> np.ndarray:
    lower = data | 32
    return ((lower >= 97) & (lower <= 122)) | (data >= 128)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Starts, ends and texts of the words of a block, and (words, hashes) for whole words and each length of beginning."""
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    starts, ends, owner = word_spans(_letters(data), offsets)
    hashed = segment_hasher(lower)

    def kinds() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(starts)), hashed(starts, ends)
        for size in BEGINNINGS:
            longer = np.flatnonzero(ends - starts > size)
            yield longer, mixed(hashed(starts[longer], starts[longer] + size))

    return starts, ends, owner, kinds()


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a block each term stands, by half of the sample and label."""
    for batch in batches:
        group = batch["half"].to_numpy() * 2 + batch["toxic"].to_numpy()
        for row, data, offsets in text_blocks(batch["text"], 1 << 20):
            *_, owner, kinds = _terms(data, offsets)
            texts, terms = map(np.concatenate, zip(*((owner[words], hashes) for words, hashes in kinds)))
            order = np.lexsort((terms, texts))
            texts, terms = texts[order], terms[order]
            fresh = np.ones(len(terms), bool)
            fresh[1:] = (texts[1:] != texts[:-1]) | (terms[1:] != terms[:-1])
            terms, groups = terms[fresh], group[row + texts[fresh]]
            distinct, at = np.unique(terms, return_inverse=True)
            counts = np.bincount(at * 4 + groups, minlength=4 * len(distinct)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts.T)], names=["term", *"abcd"])


def learnt_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Lexicons of the two halves of the sample and of all of it."""
    sizes = {(row.half, row.toxic): row["count"] for row in sample.groupBy("half", "toxic").count().collect()}
    counts = sample.select("text", "half", "toxic").mapInArrow(_counted_terms, "term long, a long, b long, c long, d long")
    counts = counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in "abcd")).where(F.col("b") + F.col("d") >= SEEN)
    lexicons = []
    for clean, toxic, halves in (("a", "b", [0]), ("c", "d", [1]), ("a + c", "b + d", [0, 1])):
        of = lambda label: 1 + sum(sizes.get((half, label), 0) for half in halves)
        odds = F.log((F.expr(toxic) + 0.5) / of(1)) - F.log((F.expr(clean) + 0.5) / of(0))
        terms = counts.where(F.expr(toxic) >= SEEN).select("term", odds.alias("weight"), (odds * F.expr(toxic)).alias("gain"))
        terms = terms.where(F.col("weight") >= 1).orderBy(F.desc("gain"), "term").limit(TERMS).toArrow()
        lexicons.append(Lexicon(terms["term"].to_numpy().view(np.uint64), terms["weight"].to_numpy()))
    return lexicons


def _spoken_to() -> np.ndarray:
    words = [word.encode() for word in SECOND_PERSON]
    ends = np.cumsum(list(map(len, words)))
    return segment_hasher(np.frombuffer(b"".join(words), np.uint8))(np.append(0, ends[:-1]), ends)


def measures(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon) -> list[np.ndarray]:
    """The :data:`MEASURES` of every text of a block."""
    count = len(offsets) - 1
    starts, ends, owner, kinds = _terms(data, offsets)
    (_, whole), *beginnings = kinds
    weight = lexicon.of(whole)
    for words, hashes in beginnings:
        weight[words] = np.maximum(weight[words], lexicon.of(hashes))
    n_words = np.bincount(owner, minlength=count)
    per_word = 1 / np.maximum(n_words, 1)

    def rate(words: np.ndarray) -> np.ndarray:
        return np.bincount(owner[words], minlength=count) * per_word

    def different(words: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(words)
        first = np.unique(mixed(whole[at] + owner[at].astype(np.uint64)), return_index=True)[1]
        return np.log1p(np.bincount(owner[at[first]], minlength=count))

    heaviest = np.zeros(count)
    np.maximum.at(heaviest, owner, weight)
    suspect = weight >= SUSPECT
    you = np.concatenate(([0], np.cumsum(np.isin(whole, _spoken_to()))))
    places = np.arange(len(starts))
    texts_start = np.searchsorted(owner, np.arange(count))
    low = np.maximum(places - NEAR, texts_start[owner])
    high = np.minimum(places + NEAR + 1, np.append(texts_start[1:], len(starts))[owner])
    near = suspect & (you[high] > you[low])

    def per_text(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    # Bytes at least one or two places into their text, and those with one after them.
    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    followed = np.append(into[1:] > 0, False)[: len(data)]
    letters, capital = _letters(data), (data >= 65) & (data <= 90)
    capitals = np.concatenate(([0], np.cumsum(capital)))
    shouted = (ends - starts > 1) & (capitals[ends] - capitals[starts] == ends - starts)
    signs = (data > 32) & (data < 127) & ~letters
    # Signs and digits between two letters; an apostrophe, a hyphen or a full stop hides nothing.
    hidden = np.zeros(len(data), bool)
    hidden[1:-1] = signs[1:-1] & letters[:-2] & letters[2:] & ~np.isin(data[1:-1], [39, 45, 46])
    hidden &= (into > 0) & followed
    stretched = np.zeros(len(data), bool)
    stretched[2:] = letters[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    stretched &= into > 1
    return [
        np.log1p(n_words),
        np.bincount(owner, weight, count) * per_word,
        heaviest,
        rate(suspect),
        rate(weight >= CLEAR),
        different(suspect),
        different(weight >= CLEAR),
        rate(near),
        per_text(capital) / np.maximum(per_text(letters), 1),
        rate(shouted),
        per_text(data == 33) * per_word,
        per_text(data == 63) * per_word,
        per_text(signs) * per_word,
        per_text(hidden) * per_word,
        per_text(stretched) * per_word,
    ]


def measured(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts`` with the :data:`MEASURES` in place of their text."""
    others = [name for name in texts.columns if name != "text"]
    schema = texts.select(*others).schema
    for name in MEASURES:
        schema = schema.add(name, "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [measures(data, offsets, lexicon) for _, data, offsets in text_blocks(batch["text"])]
            columns = [np.concatenate(parts).astype(float) for parts in zip(*blocks)] or [np.zeros(0)] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), *map(pa.array, columns)], names=schema.names)

    return texts.mapInArrow(measure, schema)


def labelled_sample(spark: SparkSession, documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """(doc_id, text, toxic, half, judge): labelled texts that may be learnt from, at most about ``size``.

    ``half`` parts them for the lexicons; those with ``judge`` are kept for calibration.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, size / max(1, known.count()))
    number = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = known.where(number < int(share * (1 << 30))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    spread = F.xxhash64("doc_id", F.lit("part"))
    # Broadcast, since the sample's size is bounded.
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    parts = {"half": F.pmod(spread, F.lit(2)).cast("int"), "judge": F.pmod(F.shiftright(spread, 8), F.lit(4)) == 0}
    return stored(spark, found.withColumns(parts), "toxicity/sample")


def fitted_trees(
    spark: SparkSession, sample: DataFrame, lexicons: list[Lexicon]
) -> tuple[PipelineModel, IsotonicRegressionModel]:
    """Trees over the measures, and the calibration of their output."""
    parts = [measured(sample.where(F.col("half") == half), lexicons[1 - half]) for half in (0, 1)]
    # A few thousand short rows, read many times.
    rows = stored(spark, parts[0].unionByName(parts[1]).coalesce(4), "toxicity/measures").coalesce(4)
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="measures")
    rows = vectors.transform(rows).select("measures", F.col("toxic").cast("double").alias("toxic"), "judge").cache()
    try:
        trees = GBTClassifier(featuresCol="measures", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=1)
        trees = trees.fit(rows.where("NOT judge"))
        told = trees.transform(rows.where("judge")).withColumn("raw", vector_to_array("probability")[1])
        scale = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(told.select("raw", "toxic"))
    finally:
        rows.unpersist()
    return PipelineModel([vectors, trees]), scale


def toxicity_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row per input row; a score is the probability that a text is toxic."""
    sample = labelled_sample(spark, documents, labels, size)
    seen = {(row.judge, row.toxic): row["count"] for row in sample.groupBy("judge", "toxic").count().collect()}
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if len(seen) < 4:
        share = sum(n for (_, toxic), n in seen.items() if toxic) / max(1, sum(seen.values()))
        scored = texts.withColumn("score", F.lit(float(share)))
    else:
        lexicons = learnt_lexicons(sample)
        trees, scale = fitted_trees(spark, sample, lexicons)
        told = trees.transform(measured(texts, lexicons[2])).select("doc_id", vector_to_array("probability")[1].alias("raw"))
        scored = scale.transform(told)
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def toxicity_scores_at(spark: SparkSession, root: str) -> DataFrame:
    return toxicity_scores(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))
