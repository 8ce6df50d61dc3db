"""Repeats between documents against brute force over the same rows."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

from quarry.llm import repeated_bytes, similar_texts


def shingles(text: str | None, size: int = 5) -> set[str]:
    words = (text or "").encode().split()
    return {b" ".join(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def test_repeated_bytes(spark, documents, rows, no_documents):
    size = repeated_bytes.THRESHOLD
    texts = [(text or "").encode() for _, text, *_ in rows]
    places = Counter(text[at : at + size] for text in texts for at in range(len(text) - size + 1))
    expected = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        kept, end, spans = bytearray(), 0, 0
        for at, byte in enumerate(text):
            if at + size <= len(text) and places[text[at : at + size]] > 1:
                spans += at > end or not end
                end = at + size
            if at >= end:
                kept.append(byte)
        expected[doc_id, len(text), bytes(kept), spans] += 1
    found = repeated_bytes.drop_repeated_bytes(spark, documents).collect()
    assert Counter((row.doc_id, row.n_bytes, bytes(row.kept), row.n_spans) for row in found) == expected
    assert repeated_bytes.drop_repeated_bytes(spark, no_documents).count() == 0


def test_similar_texts(spark, documents, rows, no_documents):
    texts = sorted({text or "" for _, text, *_ in rows})
    sets = [shingles(text) for text in texts]
    holders = defaultdict(list)
    for i, own in enumerate(sets):
        for shingle in own:
            holders[shingle].append(i)
    both = Counter((a, b) for own in holders.values() for at, a in enumerate(own) for b in own[at + 1 :])
    links = {(a, b) for (a, b), n in both.items() if n >= similar_texts.SIMILARITY * (len(sets[a]) + len(sets[b]) - n)}
    links = {frozenset((texts[a], texts[b])) for a, b in links}

    hashed = {row._h: row.text or "" for row in documents.selectExpr("xxhash64(coalesce(text, '')) AS _h", "text").collect()}
    keyed = documents.selectExpr("doc_id AS _doc", "xxhash64(coalesce(text, '')) AS _hash", "coalesce(text, '') AS text")
    pairs = similar_texts.similar_pairs(spark, keyed).collect()
    found = {frozenset((hashed[row.a], hashed[row.b])) for row in pairs}
    assert found <= links

    def classes(edges) -> dict[str, frozenset]:
        groups = {text: {text} for text in texts}
        for a, b in edges:
            if groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for text in groups[b]:
                    groups[text] = groups[a]
        return {text: frozenset(group) for text, group in groups.items()}

    true = classes(links)
    together = [(text, other) for text, group in true.items() for other in group if text != other]
    reached = classes(found)
    assert len(together) > 500
    assert sum(other in reached[text] for text, other in together) >= 0.98 * len(together)

    kept = similar_texts.keep_one_of_each_class(spark, documents)
    assert kept.schema == documents.schema
    assert kept.count() == len(set(reached.values()))
    assert similar_texts.keep_one_of_each_class(spark, no_documents).count() == 0


def test_links_within_a_large_group_of_versions(spark, monkeypatch):
    # Made-up texts: versions of one text, each with its own edits.
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    texts = []
    for i in range(400):
        own = base.copy()
        for at in rng.sample(range(400), rng.randint(2, 12)):
            own[at] = f"edit{i}"
        texts.append(" ".join(own))
    sets = [shingles(text) for text in texts]
    links = Counter()
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both >= similar_texts.SIMILARITY * (len(sets[a]) + len(sets[b]) - both):
            links.update((a, b))
    monkeypatch.setattr(similar_texts, "BLOCK", 1 << 19)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    classes = {row._hash: row.n_links for row in similar_texts.text_classes(spark, documents).collect()}
    hashes = {row.doc_id: row._h for row in documents.selectExpr("doc_id", "xxhash64(text) AS _h").collect()}
    found = Counter({i: classes.get(own, 0) for i, own in hashes.items()})
    assert all(found[i] <= links[i] for i in hashes)
    assert found.total() >= 0.98 * links.total() > 0
    keyed = documents.selectExpr("doc_id AS _doc", "xxhash64(text) AS _hash", "text")
    pairs = [(row.a, row.b) for row in similar_texts.similar_pairs(spark, keyed).collect()]
    assert len(pairs) == len(set(pairs)) == found.total() / 2
