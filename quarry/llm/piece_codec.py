"""Encode texts into the pieces of a SentencePiece model, keeping the source bytes of every piece.

A text is first normalised with the model's compiled character map: at each
place the longest entry of the map is replaced, and the source offset of every
normalised byte is recorded.  Pieces are found in the normalised text, and the
record projects each of them back to a span of the original bytes.

Where no piece crosses the start of a word, words are encoded on their own and
remembered, which gives the same ids as encoding the whole text.

Defined results: a null or empty text has no pieces but the end id.  Repeated
rows are encoded one by one; other columns of the input do not matter.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from quarry.sources import read_table

SPACE = "▁"
#: Words remembered by a task before it starts afresh; memory is bounded, results are not affected.
REMEMBERED = 200_000


class Pieces(NamedTuple):
    """Piece ids and, for each, the start and end of its source bytes."""

    ids: list[int]
    starts: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 bytes and the replacement texts."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest entry at ``at`` and its replacement; length 0 if there is none."""
        units, found, value = self.units, 0, 0
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = step(units[0])
        for place in range(at, len(data)):
            node ^= data[place]
            unit = units[node]
            if unit & 0x800000FF != data[place]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found, value = place + 1 - at, units[node] & 0x7FFFFFFF
        return found, self.texts[value : self.texts.index(0, value)] if found else b""


class PieceCodec:
    """Encoder and decoder for one model file's content."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = spec.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.unknown, self.end, self.blank = self.processor.unk_id(), self.processor.eos_id(), self.processor.piece_to_id(SPACE)
        self.by_word = (
            self.spec.add_dummy_prefix
            and self.spec.escape_whitespaces
            and not any(SPACE in p.piece.lstrip(SPACE) or p.type == kinds.USER_DEFINED for p in spec.pieces)
        )
        self.known: dict[str, tuple[int, ...]] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source offset."""
        data = text.encode()
        prefix = bool(data) and self.spec.add_dummy_prefix
        blank = SPACE if self.spec.escape_whitespaces else " "
        if self.map is None and not self.spec.remove_extra_whitespaces:
            source = np.arange(len(data) + 1)
            if self.spec.escape_whitespaces:
                widths = np.ones(len(data) + 1, np.int64)
                widths[:-1][np.frombuffer(data, np.uint8) == 32] = 3
                source = np.repeat(source, widths)
            normal = text.replace(" ", blank)
        else:
            out, origin, at, spaced = bytearray(), [], 0, self.spec.remove_extra_whitespaces
            while at < len(data):
                taken, new = self.map.longest(data, at) if self.map else (0, b"")
                if not taken:
                    taken = 1
                    while at + taken < len(data) and data[at + taken] & 0xC0 == 0x80:
                        taken += 1
                    new = data[at : at + taken]
                if spaced:
                    new = new.lstrip(b" ")
                if new:
                    escaped = new.replace(b" ", blank.encode())
                    out += escaped
                    origin += [at] * len(escaped)
                    spaced = self.spec.remove_extra_whitespaces and new.endswith(b" ")
                at += taken
            last = len(data)
            while self.spec.remove_extra_whitespaces and out.endswith(blank.encode()):
                last = origin[-len(blank.encode())]
                del out[-len(blank.encode()) :], origin[-len(blank.encode()) :]
            normal, source = out.decode(), np.array([*origin, last])
            prefix = prefix and bool(out)
        if prefix:
            normal, source = blank + normal, np.concatenate((np.full(len(blank.encode()), source[0]), source))
        return normal, source

    def _word_ids(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of words that each begin with the space mark."""
        known = self.known
        fresh = [word for word in dict.fromkeys(words) if word not in known]
        if fresh:
            if len(known) > REMEMBERED:
                known.clear()
                fresh = list(dict.fromkeys(words))
            # The library puts a space mark before every text, in place of the word's own.
            for word, ids in zip(fresh, self.processor.encode([word[1:] for word in fresh], num_threads=1)):
                known[word] = tuple(ids) if len(word) > 1 else (self.blank,)
        return [known[word] for word in words]

    def encode(self, text: str) -> Pieces:
        """Ids and source spans of the pieces of ``text``, with the end id last."""
        normal, source = self.normalise(text)
        if self.by_word:
            words = re.findall(f"{SPACE}+[^{SPACE}]+|{SPACE}+", normal)
            ids = list(chain.from_iterable(self._word_ids(words)))
        else:
            ids = self.processor.encode(text)
        if self.unknown in ids:
            found = self.processor.encode(text, out_type="immutable_proto").pieces
            offsets = np.concatenate(([0], np.cumsum([len(char.encode()) for char in text]))).astype(np.int64)
            starts, ends = (offsets[[getattr(p, side) for p in found]] for side in ("begin", "end"))
        else:
            places = source[np.concatenate(([0], np.cumsum(self.sizes[ids] if ids else []))).astype(np.int64)]
            starts, ends = places[:-1], places[1:]
        size = source[-1]
        return Pieces([*ids, self.end], np.append(starts, size), np.append(ends, size))

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def model_file(path: str | None = None) -> bytes:
    """The content of a model file; by default the 32,000-piece model in the folder named by TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def _per_batch(documents: DataFrame, model: bytes, schema: str, fields: pa.Schema, row) -> DataFrame:
    """Apply ``row(codec, text)`` to every text in Spark tasks; the model travels with the task."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            # Small slices keep the Python objects of long texts from piling up.
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [row(codec, text or "") for text in part["text"].to_pylist()]
                arrays = [part["doc_id"].cast(pa.int64())]
                arrays += [pa.array(column, field.type) for column, field in zip(zip(*rows), list(fields)[1:])]
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return documents.select("doc_id", "text").mapInArrow(mapped, schema)


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, starts and ends: the pieces of each text with their spans of source bytes."""
    fields = pa.schema([("doc_id", pa.int64())] + [(name, pa.list_(pa.int32())) for name in ("ids", "starts", "ends")])
    return _per_batch(
        documents, model, "doc_id long, ids array<int>, starts array<int>, ends array<int>", fields, PieceCodec.encode
    )


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, digests of the ids and of the decoded text, and source bytes covered by pieces."""

    def digested(codec: PieceCodec, text: str) -> tuple[int, str, str, int]:
        pieces = codec.encode(text)
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        covered = int((pieces.ends - np.maximum.accumulate(np.concatenate(([0], pieces.ends[:-1])))).clip(0).sum())
        return len(pieces.ids), digest(" ".join(map(str, pieces.ids))), digest(codec.decode(pieces.ids)), covered

    fields = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("bytes_covered", pa.int64())]
    )
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, bytes_covered long"
    return _per_batch(documents, model, schema, fields, digested)


def piece_digests_at(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and decoded text."""
    return piece_digests(read_table(spark, root, "documents"), model_file())
