"""Runs of repeated words against a search of every period, and texts without them against plain joining."""

from __future__ import annotations

import random

from quarry.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing every word with that of every distance."""
    found = []
    for period in range(1, len(words) // periodic_runs.TIMES + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(periodic_runs.LEAST, periodic_runs.TIMES * period):
                run = words[start : start + length]
                if not any(all(a == b for a, b in zip(run, run[less:])) for less in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_up_texts() -> list[str]:
    """Few different words and repeated phrases, so that runs of all periods meet, touch and hold each other."""
    rng, texts = random.Random(12), []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(1, 6)):
            phrase = rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([2, 3, 26])], k=rng.choice([1, 2, 3, 5, 8, 13, 20]))
            words += (phrase * rng.choice([1, 3, 4, 5, 9]))[: rng.randint(1, 120)]
        texts.append(" ".join(words))
    return texts


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_of_all_periods(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.collapse_runs(rows).collect():
        words = texts[row.doc_id].split()
        assert list(map(tuple, row.runs)) == all_runs(words)
        assert (row.n_words, row.collapsed) == (len(words), collapsed(words, all_runs(words)))


def test_run_over_many_tiles(spark):
    rng = random.Random(4)
    phrase = [f"w{rng.randrange(500)}" for _ in range(90)]
    length = 5 * periodic_runs.TILE + 7
    words = ["before"] * 5 + (phrase * (length // 90 + 1))[:length] + ["after"] * 9
    rows = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words))], "doc_id long, text string")
    for row in periodic_runs.collapse_runs(rows).collect():
        assert list(map(tuple, row.runs)) == [(5, length, 90), (5 + length, 9, 1)]
        assert row.collapsed == " ".join(["before"] * 5 + phrase + ["after"])


def test_odd_documents(documents, rows, no_documents):
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        if len(words) < 400:
            runs = all_runs(words)
            expected.append((doc_id, len(words), str(runs), collapsed([w.decode() for w in words], runs)))
    found = periodic_runs.collapse_runs(documents).where("n_words < 400").collect()
    found = [(r.doc_id, r.n_words, str(list(map(tuple, r.runs))), r.collapsed) for r in found]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert periodic_runs.run_summary(no_documents).count() == 0


def test_summary_names_the_most_repeated_run(spark):
    text = "x a a a a a a a b c b c b c b c b c b c b c y y y y y y y"
    row = periodic_runs.run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 1, 7, 1, 7000)
