"""Score texts with a subword lattice: a word's probability is the sum over all its segmentations.

The pieces come from an existing tokenizer file.  A forward recursion in log
space adds up the probabilities of every way to cut a word into pieces.  The
piece scores start from the order of the file and are fitted, for each language,
to the words of the training documents by expected counts.  A word seen in training is a piece of its
own as well, so it has one more segmentation, weighted by how often it was seen.

A text belongs to one of a few groups, its language, which is not looked up but
summed over: the score is the marginal probability over groups and segmentations.

Words are counted over all training documents.  The most frequent ones travel
with the tasks that score texts; all others are joined by hash.

Defined results: a null or empty text is the end token alone.  Repeated rows count
as documents each and are scored each.  Documents without a language form a group.
The columns doc_id, text and, if there is one, lang are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.blocks import segment_hasher, text_blocks, word_spans
from quarry.llm.keys import KEY, stored, with_key
from quarry.llm.piece_codec import SPACE, model_file
from quarry.sources import read_table

#: Languages with scores of their own; any others share one group.
GROUPS = 8
#: Frequent words held by every scoring task.
FREQUENT = 1 << 16
#: Passes that fit the piece scores.
FITS = 2
#: Words handled at once, and bytes of a word that one recursion runs over.
WORDS_AT_ONCE = 1 << 14
LONGEST_PART = 64


#: The logarithm of no probability: finite, so that differences are.
NOTHING = -1e30


def _log_sum(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """log(exp(one) + exp(other)); numpy runs exp and log on several values at once, but not logaddexp."""
    return np.maximum(one, other) + np.log(1 + np.exp(-np.abs(one - other)))


class PieceLattice:
    """Piece scores by group and the recursion over segmentations; words are bytes that begin with a space.

    ``scores`` has a row for each piece and a column for each group.  Pieces may
    not cross every 64th byte of a word, which bounds the work for endless words.
    """

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.scores = scores
        # All beginnings of pieces, with the number of the piece or -1: a string that begins none needs no longer look.
        number = {piece[:size]: -1 for piece in pieces for size in range(1, len(piece))}
        number |= {piece: i for i, piece in enumerate(pieces)}
        ends = np.cumsum([len(begun) for begun in number])
        starts = np.append(0, ends[:-1])
        hashes = segment_hasher(np.frombuffer(b"".join(number), np.uint8))(starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.piece = hashes[order], np.fromiter(number.values(), np.int64, len(number))[order]
        # Most other strings are told by the first bits of their hash.
        self.begun = np.zeros(1 << 22, bool)
        self.begun[self.hashes >> np.uint64(42)] = True

    def _forward(self, parts: list[bytes], scores: np.ndarray) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
        """Log sums by part, end and group; the pieces found; the parts' order, longest first; their totals."""
        lengths = np.array([len(part) for part in parts])
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        starts, lengths = (ends - lengths)[order], lengths[order]
        hashed = segment_hasher(np.frombuffer(b"".join(parts), np.uint8))
        sums = np.full((lengths[0] + 1, len(parts), scores.shape[1]), NOTHING)
        sums[0] = 0
        pieces = []
        for start in range(lengths[0]):
            rows = np.arange(np.searchsorted(-lengths, -start, "left"))
            for end in range(start + 1, lengths[0] + 1):
                rows = rows[: np.searchsorted(rows, np.searchsorted(-lengths, -end, "right"))]
                hashes = hashed(starts[rows] + start, starts[rows] + end)
                likely = self.begun[hashes >> np.uint64(42)]
                rows, hashes = rows[likely], hashes[likely]
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                hit = self.hashes[at] == hashes
                rows, piece = rows[hit], self.piece[at[hit]]
                if not len(rows):
                    break
                whole = piece >= 0
                own, piece = rows[whole], piece[whole]
                if len(own):
                    pieces.append((start, end, own, piece))
                    sums[end, own] = _log_sum(sums[end, own], sums[start, own] + scores[piece])
        return sums, pieces, order, sums[lengths, np.arange(len(parts))]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """The log probability of every word in every group, summed over its segmentations."""
        parts, owner = _parts(words)
        _, _, order, totals = self._forward(parts, self.scores)
        out = np.zeros((len(words), totals.shape[1]))
        np.add.at(out, owner[order], totals)
        return out

    def expected(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each group expects each piece in words of the given weights, in the order of the pieces given.

        Most words are those of one group, so each group runs over its own.
        """
        found = np.zeros(self.scores.shape)
        for group, own in enumerate(weights.T):
            held = np.flatnonzero(own)
            if len(held):
                found[:, group] = self._expected([words[i] for i in held], own[held], self.scores[:, group, None])
        return found

    def _expected(self, words: list[bytes], weights: np.ndarray, scores: np.ndarray) -> np.ndarray:
        parts, owner = _parts(words)
        sums, pieces, order, totals = self._forward(parts, scores)
        sums, totals, scores, weights = sums[..., 0], totals[:, 0], scores[:, 0], weights[owner[order]]
        after = np.full(sums.shape, NOTHING)
        after[np.array([len(part) for part in parts])[order], np.arange(len(parts))] = 0
        shares = []
        for start, end, rows, piece in reversed(pieces):
            onward = after[end, rows] + scores[piece]
            after[start, rows] = _log_sum(after[start, rows], onward)
            shares.append(np.exp(sums[start, rows] + onward - totals[rows]) * weights[rows])
        found = np.concatenate([piece for *_, piece in reversed(pieces)])
        return np.bincount(found, np.concatenate(shares), len(scores))


def _parts(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words in parts of bounded length, and the word that each part belongs to."""
    if max(map(len, words)) <= LONGEST_PART:
        return words, np.arange(len(words))
    parts = [(word[at : at + LONGEST_PART], i) for i, word in enumerate(words) for at in range(0, len(word), LONGEST_PART)]
    return [part for part, _ in parts], np.array([i for _, i in parts])


def piece_list(model: bytes) -> list[bytes]:
    """The distinct pieces of a tokenizer file and all single bytes, in the order of the file."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = [p.piece.replace(SPACE, " ").encode() for p in proto.pieces if p.type == proto.SentencePiece.NORMAL]
    # A word has one space, at its start.
    return list(dict.fromkeys([p for p in normal if b" " not in p[1:]] + [bytes([i]) for i in range(256)]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by group with their training count; the end token is the empty word."""
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            counts: dict[int, Counter] = {}
            for text, group, train in zip(part["text"], part["place"].to_pylist(), part["train"].to_pylist()):
                words = text.as_py().encode().lower().split()
                own = counts.setdefault(group if train else -1, Counter())
                own.update(words)
                own[b""] += 1
            for group, own in counts.items():
                numbers = np.fromiter(own.values(), np.int64, len(own)) if group >= 0 else np.zeros(len(own), np.int64)
                arrays = [pa.array(list(own), pa.binary()), pa.array(np.full(len(own), group, np.int32)), pa.array(numbers)]
                yield pa.RecordBatch.from_arrays(arrays, names=["word", "place", "n"])


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    for at in range(0, len(batch), WORDS_AT_ONCE):
        yield at, [b" " + word for word in batch["word"].slice(at, WORDS_AT_ONCE).to_pylist()]


def fitted_lattice(words: DataFrame, pieces: list[bytes], groups: int, fits: int = FITS) -> PieceLattice:
    """Piece scores fitted to each group's training words; what a pass gathers is a row for each piece.

    ``words`` holds word and the counts n0, n1, ... by group.  Every word counts
    once: the pieces have to explain new words, which are like rare words and not
    like the frequent ones.
    """
    names = [f"n{group}" for group in range(groups)]
    shares = lambda counts: np.log(counts) - np.log(counts.sum(axis=0))
    lattice = PieceLattice(pieces, shares(np.repeat(1 / (np.arange(len(pieces)) + 10.0), groups).reshape(-1, groups)))
    for _ in range(fits):

        def expected(batches: Iterator[pa.RecordBatch], lattice: PieceLattice = lattice) -> Iterator[pa.RecordBatch]:
            found = np.zeros((len(pieces), groups))
            for batch in batches:
                for at, own in _words(batch):
                    part = batch.slice(at, len(own))
                    found += lattice.expected(own, np.stack([part[name].to_numpy() > 0 for name in names], axis=1))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, [np.arange(len(found)), *found.T])), names=["piece", *names])

        schema = "piece long, " + ", ".join(f"{name} double" for name in names)
        sums = words.where("total > 0").select("word", *names).mapInArrow(expected, schema)
        counts = np.full((len(pieces), groups), 0.1)
        for row in sums.groupBy("piece").agg(*(F.sum(name) for name in names)).collect():
            counts[row[0]] += row[1:]
        lattice = PieceLattice(pieces, shares(counts))
    return lattice


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block and of each text's end token, and their text numbers."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    starts, ends, owner = word_spans(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)
    texts = np.arange(len(offsets) - 1)
    starts, ends = np.concatenate((starts, texts * 0)), np.concatenate((ends, texts * 0))
    return segment_hasher(lower)(starts, ends), np.concatenate((owner, texts))


def lattice_scores(spark: SparkSession, documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10), a row per input row.

    ``base_score`` is that of single words with half a count added to each.
    """
    language = F.coalesce("lang", F.lit("")) if "lang" in documents.columns else F.lit("")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), language.alias("lang"))
    train = ~held_out(F.col("doc_id"))
    top = rows.where(train).groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(GROUPS - 1).collect()
    shares = [row["count"] for row in top]
    shares.append(max(1, rows.where(train).count() - sum(shares)))
    place = reduce(lambda other, i: F.when(F.col("lang") == top[i]["lang"], i).otherwise(other), range(len(top)), F.lit(len(top)))
    groups = range(len(shares))

    counted = rows.select("text", place.alias("place"), train.alias("train")).mapInArrow(_counted, "word binary, place int, n long")
    sums = [F.sum(F.when(F.col("place") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in groups]
    words = counted.groupBy("word").agg(*sums).withColumn("total", reduce(Column.__add__, [F.col(f"n{g}") for g in groups]))
    words = stored(spark, words, "word_counts")
    facts = words.agg(
        *(F.coalesce(F.sum(f"n{g}"), F.lit(0)).alias(f"n{g}") for g in groups),
        F.count_if(F.col("total") > 0).alias("known"),
        F.count_if(F.col("total") == 1).alias("once"),
    ).first()
    sizes = np.array([facts[f"n{g}"] for g in groups], float)
    tokens = int(sizes.sum())
    # New words get as many counts as there were words seen once.
    prior = float(max(1, facts["once"]))
    lattice = fitted_lattice(words, piece_list(model), len(shares))

    names = ["word", "base", "known", *(f"s{g}" for g in groups)]
    base_total = np.log10(tokens + 0.5 * (facts["known"] + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, own in _words(batch):
                part = batch.slice(at, len(own))
                ends = np.cumsum([len(word) for word in own])
                starts = np.append(0, ends[:-1]) + 1
                hashes = segment_hasher(np.frombuffer(b"".join(own), np.uint8))(starts, ends)
                total = part["total"].to_numpy()
                new = prior * np.exp(lattice.log_probabilities(own))
                columns = [hashes.view(np.int64), np.log10(total + 0.5) - base_total, (total > 0).astype(np.int64)]
                columns += [np.log10(part[f"n{g}"].to_numpy() + new[:, g] + 1e-300) - np.log10(sizes[g] + prior) for g in groups]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), part["total"]], names=[*names, "total"])

    kinds = "word long, base double, known long, " + ", ".join(f"s{g} double" for g in groups)
    table = stored(spark, words.mapInArrow(scored, kinds + ", total long"), "word_scores")
    head = table.orderBy(F.desc("total"), "word").limit(FREQUENT).drop("total").toArrow().sort_by("word")
    frequent = [head[name].to_numpy() for name in names]

    def looked_up(batches: Iterator[pa.RecordBatch], rare: bool) -> Iterator[pa.RecordBatch]:
        hashes, values = frequent[0], np.stack([*frequent[1:]] + [np.ones(len(frequent[0]))]).astype(float)
        for batch in batches:
            keys = [batch[name].to_numpy(zero_copy_only=False) for name in KEY]
            for row, data, offsets in text_blocks(batch["text"]):
                found, text = _hashed_words(data, offsets)
                found = found.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = hashes[at] == found
                if rare:
                    own = np.flatnonzero(~hit)
                    columns = [key[row + text[own]] for key in keys] + [found[own]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[*KEY, "word"])
                else:
                    count = len(offsets) - 1
                    sums = [np.bincount(text[hit], value[at[hit]], count) for value in values]
                    columns = [key[row : row + count] for key in keys] + [sums[0], sums[1].astype(np.int64), *sums[2:-1]]
                    columns += [np.bincount(text, minlength=count)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[*KEY, *names[1:], "n_tokens"])

    texts = with_key(rows.select("doc_id", "text")).select("doc_id", *KEY, "text")
    kinds = "_doc long, _hash long, " + kinds.removeprefix("word long, ")
    common = texts.select(*KEY, "text").mapInArrow(lambda b: looked_up(b, False), kinds + ", n_tokens long")
    rare = texts.select(*KEY, "text").mapInArrow(lambda b: looked_up(b, True), "_doc long, _hash long, word long")
    rare = rare.join(table.drop("total"), "word").drop("word").withColumn("n_tokens", F.lit(0).cast("long"))
    both = common.withColumn("copies", F.lit(1)).unionByName(rare.withColumn("copies", F.lit(0)))
    # Rows with the same key have the same text, so each has an equal share of the sums.
    sums = both.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in [*names[1:], "n_tokens", "copies"]))
    weights = [float(np.log10(share / sum(shares))) for share in shares]
    parts = [F.col(f"s{g}") / F.col("copies") + weights[g] for g in groups]
    most = F.greatest(*parts, F.lit(-np.inf))
    score = most + F.log10(reduce(Column.__add__, [F.pow(F.lit(10.0), part - most) for part in parts]))
    share = lambda name: (F.col(name) / F.col("copies")).cast("long").alias(name)
    result = sums.select(*KEY, "copies", share("n_tokens"), share("known"), (F.col("base") / F.col("copies")).alias("base_score"), score.alias("score"))
    ids = with_key(documents.select("doc_id", "text")).select("doc_id", *KEY)
    return ids.join(result, KEY).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def lattice_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document, learnt from those that are not held out."""
    return lattice_scores(spark, read_table(spark, root, "documents"), model_file())
