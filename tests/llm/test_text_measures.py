"""Per-document measures against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import sentencepiece

from quarry.llm import licence_scan, line_runs, piece_codec, quality_rules

UPPER = {c: c + 32 for c in range(65, 91)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same(frame, columns: list[str], expected: list[tuple]) -> None:
    assert Counter(map(tuple, frame.select(*columns).collect())) == Counter(expected)


def test_licence_phrases(documents, rows, no_documents):
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        found = [
            (at, label)
            for phrase, label in licence_scan.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        at = [place for place, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        expected.append((doc_id, len(words), len(found), min(at, default=None), max(at, default=None), labels))
    scanned = licence_scan.scan_licences(documents).cache()
    same(scanned, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    for row in scanned.collect():
        assert 0 <= row.score <= 1 and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert bool(row.labels) == (row.score > 0)
    assert licence_scan.scan_licences(no_documents).count() == 0


def test_licence_notice_with_changed_words(spark):
    # Made-up uses of public licence notices.
    notice = "Permission is hereby granted, free of charge, to ANY person obtaining a copy of this program and associated documentation files"
    texts = [f"Intro words. {notice}.", "permission is granted to any visitor", "free of charge to any person"]
    found = licence_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = {row.doc_id: (row.labels, [(s.start, s.end) for s in row.spans]) for row in found.collect()}
    assert labels == {0: ("mit", [(2, 22)]), 1: ("", []), 2: ("", [])}


def test_piece_ids_and_spans(documents, rows, no_documents):
    model = piece_codec.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_eos=True)
        expected.append((doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids))))
    same(piece_codec.piece_digests(documents, model), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)
    codec = piece_codec.PieceCodec(model)
    for _, text, *_ in rows[:40]:
        ids, starts, ends = codec.encode(text or "")
        source = (text or "").encode()
        assert len(ids) == len(starts) == len(ends) and ends[-1] == len(source)
        assert b"".join(source[a:b] for a, b in zip(starts, ends)) == source
    assert piece_codec.encode_documents(no_documents, model).count() == 0


def test_common_lines(spark, documents, rows, no_documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    lines = [(text or "").split("\n") for _, text, *_ in rows]
    holders = Counter(k for own in lines for k in {key(line) for line in own} if k)
    expected = []
    for (doc_id, *_), own in zip(rows, lines):
        kept = [line for line in own if holders[key(line)] < line_runs.COMMON]
        expected.append((doc_id, len(own), len(own) - len(kept), "\n".join(kept)))
    dropped = line_runs.drop_common_lines(spark, documents).cache()
    same(dropped, ["row.doc_id", "n_lines", "n_dropped", "row.text"], expected)
    assert dropped.select("row.*").columns == documents.columns
    assert {row.n_words for row in dropped.select("row.n_words").collect()} == {"own", None}
    assert line_runs.drop_common_lines(spark, no_documents).count() == 0


def test_runs_are_compacted_and_keep_counts(spark):
    runs = line_runs.LineRuns(spark, common=4, fanout=2)
    for batch in ([1, 1, 2], [1, 2, 3], [1, 3], [1, 2, 2], [1, 4]):
        runs.add(spark.createDataFrame([(line,) for line in batch], "line long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {row.line for row in runs.common_lines().collect()} == {1, 2}


def repeated_words(words: list[str]) -> tuple[int, int]:
    """Words in windows found twice or more, and the longest repeat, by comparing windows of every length."""
    covered, longest = set(), 0
    size = quality_rules.MIN_REPEAT
    while True:
        places: dict[tuple, list[int]] = {}
        for at in range(len(words) - size + 1):
            places.setdefault(tuple(words[at : at + size]), []).append(at)
        again = [at for own in places.values() if len(own) > 1 for at in own]
        if not again:
            return len(covered), longest
        if size == quality_rules.MIN_REPEAT:
            covered = {at + i for at in again for i in range(size)}
        longest, size = size, size + 1


def test_quality_measures(documents, rows, no_documents):
    expected = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), *repeated_words(words)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    same(quality_rules.measure_quality(documents), columns, expected)
    good = Counter(row[0] for row in expected if row[1] >= 20 and 100 * row[5] <= 30 * row[1] and row[6] <= quality_rules.MAX_LONGEST)
    kept = quality_rules.keep_good_documents(documents)
    assert kept.schema == documents.schema
    rows_kept = kept.collect()
    assert Counter(row.doc_id for row in rows_kept) == good and {row.n_words for row in rows_kept} == {"own", None}
    assert quality_rules.keep_good_documents(no_documents).count() == 0


def test_longest_repeats_within_their_text():
    words = np.array([1, 2, 3, 1, 2, 3, 9, 1, 2, 3], np.uint64)
    texts = np.array([0, 0, 0, 0, 0, 0, 0, 1, 1, 1])
    assert quality_rules.longest_repeats(words, texts, 2).tolist() == [3, 2, 0, 3, 2, 0, 0, 0, 0, 0]
