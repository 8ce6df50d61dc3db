"""Phrases that stand together, against counting every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import collocations

UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        often = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= least}
        inside = {
            longer[i:j]
            for longer, n in often.items()
            for i in range(len(longer))
            for j in range(i + 2, len(longer) + 1)
            if j - i < len(longer) and n >= own[longer[i:j]]
        }
        scored = []
        for phrase, a in often.items():
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least,top", [(100, 2000), (12, 50)])
def test_phrases_of_all_documents(spark, documents, rows, least, top):
    found = collocations.collocations(spark, documents, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == expected([(text, lang) for _, text, lang, *_ in rows], least, 5, top) != []


def test_hot_prefixes_are_cut_into_parts(spark):
    # Made-up texts in which one word begins most phrases, and a language without a name.
    texts = [(f"the w{i % 7} the w{i % 5}; the The\tw{i % 3}", None if i % 2 else "und") for i in range(400)]
    found = collocations.collocations(spark, spark.createDataFrame(texts, "text string, lang string"), least=5)
    assert sorted(map(tuple, found.collect())) == expected(texts, 5, 5, 2000) != []


def test_scores_beyond_64_bits(spark):
    n, total, l, r = 10**13 + 7, 9 * 10**15 + 1, 3 * 10**13 + 1, 2 * 10**13 + 9
    row = spark.createDataFrame([(n, total, [l, l], [r, r])], "n long, total long, firsts array<long>, rests array<long>")
    cut = row.select(collocations.lowest_cut().alias("cut")).first().cut
    assert (cut.score, cut["at"], cut.l, cut.r) == (1000 * n * total // (l * r), 0, l, r)


def test_no_documents(spark, no_documents):
    assert collocations.collocations(spark, no_documents).count() == 0
