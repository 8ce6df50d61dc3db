"""Documents for the tests of text preparation: odd rows made up here, and those of the test data."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, _hash string"

#: Made-up odd texts: nothing, blanks, other white space, characters outside ASCII, one word.
ODD = [None, "", " ", "\n\n", "\t x\x0b\r\n\x1f y\x85z q", "Übergröße ÄÖ ÉCOLE \U0001f600 ﬁn é", "word", "a b c d e", "▁ ▁▁x  \x00 y"]


def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda count: " ".join(rng.choices(words, k=count))
    shared, long = prose(70), prose(60_000)
    texts = [*ODD, prose(300), f"{prose(90)}\n{shared}\n{prose(40)}", f"{shared} {prose(120)}", f"{prose(30)} {shared}", long]
    texts += [f"{prose(12)}\n Common LINE \n{prose(9)}\n\n" for _ in range(12)]
    copy = prose(400).split()
    for at in (3, 200, 390):
        texts.append(" ".join([*copy[:at], "changed", *copy[at + 1 :]]))
    # Versions of one text, more and more changed.
    version = prose(300).split()
    for count in range(45):
        own = version.copy()
        for at in rng.sample(range(300), count // 4):
            own[at] = "edited"
        texts.append(" ".join(own))
    rows = [(i + 10_000_000, text) for i, text in enumerate(texts)]
    # Repeated rows, one id with two texts, and texts without an id.
    rows += [rows[9], rows[9], (rows[10][0], prose(50)), (None, prose(80)), (None, texts[9]), (None, None)]
    return [(doc_id, text, None if i % 4 == 0 else "xx", "own", "own") for i, (doc_id, text) in enumerate(rows)]


@pytest.fixture(scope="session")
def rows(medium_root) -> list[tuple]:
    """(doc_id, text, lang, n_words, _hash); the last two columns only have names that could clash."""
    table = pq.read_table(f"{medium_root}/documents.parquet", columns=["doc_id", "text", "lang"]).to_pylist()
    return odd_rows() + [(row["doc_id"], row["text"], row["lang"], None, None) for row in table]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
