"""Scores, benchmark questions and archives against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import lattice_scores, leaked_questions, warc
from quarry.llm.piece_codec import model_file

UPPER = {c: c + 32 for c in range(65, 91)}


def test_word_probability_sums_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"bb", b" ab"]
    shares = np.array([0.1, 0.1, 0.2, 0.2, 0.2, 0.1, 0.1])
    share = dict(zip(pieces, shares))

    def total(word: bytes) -> float:
        return sum(share.get(word[:n], 0) * total(word[n:]) for n in range(1, len(word) + 1)) if word else 1.0

    words = [b" abb", b" a", b" ", b" abab", b" c"]
    found = np.exp(lattice_scores.PieceLattice(pieces, np.log(shares)[:, None]).log_probabilities(words))[:, 0]
    assert found == pytest.approx([total(word) for word in words])


def test_scores(spark, documents, rows, no_documents):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)), ""] for _, text, *_ in rows]
    out = [zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 5 == 1 for doc_id, *_ in rows]
    counts = Counter(token for own, held in zip(tokens, out) if not held for token in own)
    n = sum(counts.values())
    base = [sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in own) for own in tokens]
    expected = Counter(
        (doc_id, held, len(own), sum(t in counts for t in own), n, round(score, 4))
        for (doc_id, *_), held, own, score in zip(rows, out, tokens, base)
    )
    found = lattice_scores.lattice_scores(spark, documents, model_file()).collect()
    got = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found)
    assert got == expected
    assert all(row.score < 0 for row in found)
    assert lattice_scores.lattice_scores(spark, no_documents, model_file()).count() == 0


def test_scores_beat_the_base_on_held_out_texts(spark, medium_root):
    held = lattice_scores.lattice_scores_at(spark, medium_root.replace("sf0.01", "sf0.1")).where("held_out")
    sums = held.groupBy().sum("score", "base_score").first()
    assert sums[0] > 0.98 * sums[1]


#: Made-up questions and texts that hold them, some with other numbers and names.
QUESTIONS = [
    (1, "A farmer named Alice sold 12 baskets of pears and then bought 12 more baskets for 7 dollars each at the market. How much did Alice pay?"),
    (2, "Explain why the surface of a calm lake reflects the colours of the evening sky better than a rough one does."),
    (3, "Too short to tell"),
    (4, None),
]
TEXTS = {
    1: f"Some words before. {QUESTIONS[0][1]} And some after.",
    2: "A farmer named Robert sold 31 baskets of pears and then bought 31 more baskets for 9 dollars each at the market. How much did Robert pay?",
    3: "A farmer named Robert sold 31 baskets of pears and then bought 45 more baskets for 9 dollars each at the market. How much did Robert pay?",
    4: f"x {QUESTIONS[1][1].upper()} y",
    5: "A calm lake is blue. Too short to tell. A farmer sold pears at the market.",
    6: None,
    7: "",
}


def test_leaked_questions(spark, documents, no_documents):
    benchmark = spark.createDataFrame(QUESTIONS + QUESTIONS[:1], "item_id long, text string")
    texts = spark.createDataFrame([(i, text, "own") for i, text in TEXTS.items()], "doc_id long, text string, item_id string")
    found = leaked_questions.leaked_questions(spark, texts, benchmark).collect()
    assert {(row._doc, row.item_id) for row in found} == {(1, 1), (2, 1), (4, 2)}
    kept = leaked_questions.drop_leaking_documents(spark, texts, benchmark)
    assert {row.doc_id for row in kept.collect()} == {3, 5, 6, 7} and kept.columns == texts.columns
    assert leaked_questions.drop_leaking_documents(spark, documents, benchmark).count() == documents.count()
    assert leaked_questions.drop_leaking_documents(spark, no_documents, benchmark).count() == 0
    assert leaked_questions.drop_leaking_documents(spark, texts, benchmark.limit(0)).count() == len(TEXTS)


def test_questions_with_moved_words_and_short_ones(spark):
    # Made-up questions, and texts that hold them with a word put in, a longer name, at any place, or full of numbers.
    moved = "Explain why the surface of a calm lake reflects the colours of the evening sky better than a rough one does"
    named = "We all know that last summer Paris sold more tickets for boats than in any year before so how many did Paris sell"
    short = "Which metal melts in a warm hand"
    dense = "Add 3 5 8 13 21 34 55 89 now"
    benchmark = spark.createDataFrame(list(enumerate([moved, named, short, dense])), "item_id long, text string")
    texts = [moved.replace("reflects the", "reflects all the"), named.replace("Paris", "New York"), f"so {dense}"]
    texts += [" ".join(["x"] * count + [short]) for count in range(7)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(row._doc, row.item_id, row.at) for row in leaked_questions.leaked_questions(spark, documents, benchmark).collect()}
    assert found == {(0, 0, 0), (1, 1, 0), (2, 3, 1)} | {(3 + count, 2, count) for count in range(7)}


def test_exact_passages_of_the_benchmark_are_found(spark, medium_root):
    words = lambda text: re.sub(r"[^\w\s]+", "", (text or "").lower()).split()
    runs = lambda own: {" ".join(own[i : i + 20]) for i in range(len(own) - 19)}
    read = lambda name, key: [(row[key], row["text"]) for row in spark.read.parquet(f"{medium_root}/{name}.parquet").collect()]
    known = set().union(*(runs(words(text)) for _, text in read("benchmark", "item_id")))
    leaks = {doc_id for doc_id, text in read("documents", "doc_id") if runs(words(text)) & known}
    found = {row.doc_id for row in leaked_questions.leaked_questions_at(spark, medium_root).collect()}
    assert leaks and leaks <= found, (len(leaks), sorted(leaks - found)[:20], sorted(found - leaks)[:20])


def test_archives(spark, out_dir):
    big = "<p>é</p>\r\n\r\n" * 200
    # Made-up pages; the last three have no id, a repeated id and a damaged address.
    pages = [(1, "http://a", big), (2, "http://b", big), (5, None, big), (3, "http://c", "small"), (4, "http://d", "small")]
    pages += [(6, "http://e", None), (7, "http://f", ""), (None, "http://g", big), (5, "http://h", big), (8, "bad\r\nurl", big + "x")]
    frame = spark.createDataFrame([(*page, "own") for page in pages], "page_id long, url string, payload string, refers_to string")
    frame = frame.selectExpr("page_id", "url", "coalesce(payload, '') AS payload")
    warc.write_archives(warc.resolve_revisits(frame), f"{out_dir}/archives")
    found = warc.read_archives(spark, f"{out_dir}/archives").collect()
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = html == big and page_id != 5
        expected[page_id, len(payload), hashlib.sha1(payload).hexdigest(), 5 if revisit else None, None if revisit else payload] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in found) == expected
    assert all((row.record_type == "revisit") == (row.refers_to is not None) for row in found)


def test_no_pages(spark, out_dir):
    frame = spark.createDataFrame([], "page_id long, url string, payload string")
    warc.write_archives(warc.resolve_revisits(frame), f"{out_dir}/none")
    assert warc.read_archives(spark, f"{out_dir}/none").count() == 0
