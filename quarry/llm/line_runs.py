"""Remove lines that many documents share, with levelled runs of line hashes.

A run is a table of line hashes and how many documents hold each, sorted by
hash.  A new batch of documents first drops the hashes that the runs already
show to be common (an anti-join), then adds the rest as a run of its own.  When
a level has gathered enough runs they are merged into one run of the next
level, so a corpus that grows batch by batch keeps few, mostly large runs.

A line is compared by its text without white space at the ends and with A-Z
lower-cased; blank lines are never common.

Defined results: a null or empty text is one empty line and stays so.  Every
row of the input counts as a document, repeated rows too.  A text that loses
all lines becomes empty.  Only the columns doc_id and text are read.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.keys import KEY, keyed_texts, let, stored, whole_rows
from quarry.sources import read_table

#: Documents that must hold a line for it to be common.
COMMON = 10
#: Runs of a level that are merged into one of the next.
FANOUT = 3
BATCHES = 4


def line_hashes(text: Column) -> Column:
    """The hash of every line's key, null for blank lines."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))

    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
        return F.when(key != "", F.xxhash64(key))

    return F.transform(F.split(lower, "\n", -1), hashed)


class LineRuns:
    """Levelled runs of (line, documents)."""

    def __init__(self, spark: SparkSession, common: int = COMMON, fanout: int = FANOUT):
        self.spark, self.common, self.fanout = spark, common, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def totals(self) -> DataFrame | None:
        """Documents by line over all runs."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, batch: DataFrame) -> None:
        """Take a batch with one row (line) for each document that holds the line."""
        seen = self.totals()
        if seen is not None:
            batch = batch.join(seen.where(F.col("documents") >= self.common), "line", "left_anti")
        self._put(0, batch.groupBy("line").agg(F.count(F.lit(1)).alias("documents")))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(self.spark, run.sortWithinPartitions("line"), "line_run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))

    def common_lines(self) -> DataFrame:
        """The lines that at least ``common`` documents hold."""
        return self.totals().where(F.col("documents") >= self.common).select("line")


def common_lines(spark: SparkSession, documents: DataFrame, common: int = COMMON, batches: int = BATCHES) -> DataFrame:
    """Hashes of the lines found in at least ``common`` documents, fed batch by batch through the runs."""
    texts = keyed_texts(documents)
    lines = texts.select(
        F.pmod(F.col("_hash"), F.lit(batches)).cast("int").alias("batch"),
        F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"),
    )
    lines = stored(spark, lines.where(F.col("line").isNotNull()), "line_batches")
    runs = LineRuns(spark, common)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("line"))
    return runs.common_lines()


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted places ``dropped``, from the stretches between them."""

    def joined(lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), dropped)
        after = F.concat(dropped, F.array(F.size(lines)))
        stretches = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        return F.array_join(F.flatten(stretches), "\n")

    return let(F.split(text, "\n", -1), joined)


def drop_common_lines(spark: SparkSession, documents: DataFrame, common: int = COMMON) -> DataFrame:
    """(row, n_lines, n_dropped): the rows of ``documents`` with the common lines taken out of ``text``, and their counts."""
    found = stored(spark, common_lines(spark, documents, common), "common_lines")
    places = (
        keyed_texts(documents)
        .distinct()
        .select(*KEY, F.posexplode(line_hashes(F.col("text"))).alias("place", "line"))
        .where(F.col("line").isNotNull())
        .join(found, "line", "left_semi")
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_list("place")).alias("_dropped"))
    )
    text, dropped = F.coalesce("_row.text", F.lit("")), F.col("_dropped")
    kept = F.when(dropped.isNull(), text).otherwise(without_lines(text, dropped))
    return (
        whole_rows(documents)
        .join(places, KEY, "left")
        .select(
            F.col("_row").withField("text", kept).alias("row"),
            F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
            F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def common_lines_dropped_at(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and a digest of the text that stays."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    kept = drop_common_lines(spark, documents)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("row.text").cast("binary"), 256).alias("kept_sha256"))
