"""Find benchmark questions in documents, also where their numbers, names or units were changed.

Texts are turned into templates: numbers, names and units of measure become typed
slots, and case and punctuation go.  Windows of seven words of the templates,
one from every word on, are joined by hash.  A window of little but slots would
meet every table of numbers: it is joined by its own words, and by a longer
template.

A document and a question that meet are then laid side by side at every shift at
which they share a window.  Words put in or left out move the rest of a question,
so what stands in place at neighbouring shifts is added up.  The question counts as
leaked if enough of its words are found, and its slots are filled consistently: one
value of the question always becomes the same value of the document.

Defined results: null and empty texts match nothing.  Repeated questions are
reported each, repeated documents too.  Questions below seven words are too
short to tell and match nothing, and so do those of which no seven words in a row
are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.keys import KEY, keyed_texts, let, stored, whole_rows, with_key
from quarry.sources import read_table

#: Words of a window.
WINDOW = 7
#: Least words of a window that are not slots.
PLAIN = 4
#: Words of the longer window where a window has too many slots.
LONG = 13
#: Most words of a name to either side of one of them.
NAME = 8
#: Share of a question's words that must stand in the document.
COVERED = 0.6
UNITS = "kg|g|mg|km|m|cm|mm|l|ml|miles?|feet|inches|hours?|minutes?|seconds?|days?|weeks?|years?|dollars?|euros?|percent"


def words_of(text: Column) -> Column:
    """Lower-cased words without punctuation."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", "")), r"\s+")


def template_of(text: Column) -> Column:
    """The words of a text with numbers, names and units replaced by 0, 1 and 2; as many words as :func:`words_of`."""
    text = F.regexp_replace(text, r"\p{N}+(?:[.,:]\p{N}+)*", "0")
    # A capital letter within a sentence begins a name, unless all letters are capitals.
    text = F.regexp_replace(text, r"(?<=[^.!?\s]\s)\p{Lu}\p{Ll}\p{L}*", "1")
    return words_of(F.regexp_replace(text, rf"(?<=\b0\s)(?:{UNITS})\b", "2"))


def _windows(text: Column) -> Column:
    """(at, hash) of the windows that begin at every word."""

    def plain(words: Column) -> Column:
        return F.size(F.filter(words, lambda word: ~word.isin("0", "1", "2"))) >= PLAIN

    def windows(both: Column) -> Column:
        words, template = both["words"], both["template"]
        last = F.size(template) - WINDOW

        def window(at: Column) -> Column:
            def hashed(own: Column) -> Column:
                tells = plain(own)
                value = F.when(tells, F.xxhash64(own)).otherwise(F.xxhash64(F.slice(words, at + 1, WINDOW)))
                return F.struct(at.alias("at"), value.alias("hash"), tells.alias("tells"))

            return let(F.slice(template, at + 1, WINDOW), hashed)

        def with_longer(found: Column) -> Column:
            full = F.filter(found, lambda x: ~x["tells"] & (x["at"] + LONG <= F.size(template)))
            full = F.filter(full, lambda x: plain(F.slice(template, x["at"] + 1, LONG)))
            longer = F.transform(full, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(F.slice(template, x["at"] + 1, LONG)).alias("hash")))
            return F.concat(F.transform(found, lambda x: F.struct(x["at"].alias("at"), x["hash"].alias("hash"))), longer)

        return F.when(last >= 0, let(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window), with_longer))

    return let(F.struct(words_of(text).alias("words"), template_of(text).alias("template")), windows)


def _laid(both: Column, shifts: Column) -> Column:
    """(at, covered, consistent) of a question laid over a text at some shifts together."""

    def same(place: Column, shift: Column) -> Column:
        return F.coalesce(F.get(both["doc_template"], place + shift) == F.get(both["own_template"], place), F.lit(False))

    def stands(place: Column, shift: Column) -> Column:
        # With several shifts to choose from, one common word alone is chance.
        return same(place, shift) & ((F.size(shifts) == 1) | same(place - 1, shift) | same(place + 1, shift))

    def judged(hits: Column) -> Column:
        found = F.filter(hits, lambda hit: F.size(hit["shifts"]) > 0)
        slots = F.filter(found, lambda hit: F.get(both["own_template"], hit["place"]).isin("0", "1"))

        def name(at: Column) -> Column:
            """All words of the name that the text has at a word."""
            around = F.sequence(F.lit(-NAME), F.lit(NAME))
            own = F.filter(around, lambda d: F.forall(F.sequence(F.lit(0), d), lambda k: F.coalesce(F.get(both["doc_template"], at + k) == "1", F.lit(False))))
            return F.concat_ws(" ", F.transform(own, lambda d: F.get(both["doc_words"], at + d)))

        def values(hit: Column) -> Column:
            words = F.transform(hit["shifts"], lambda shift: F.get(both["doc_words"], hit["place"] + shift))
            names = F.transform(hit["shifts"], lambda shift: name(hit["place"] + shift))
            return F.when(F.get(both["own_template"], hit["place"]) == "1", F.concat(words, names)).otherwise(words)

        fills = F.transform(
            slots,
            lambda hit: F.struct(
                F.get(both["own_words"], hit["place"]).alias("own"),
                values(hit).alias("doc"),
            ),
        )

        def consistent(fills: Column) -> Column:
            # A slot may be filled by one word or a name of several, and differently at each shift; one value must fit everywhere.
            return F.forall(
                fills,
                lambda fill: F.exists(fill["doc"], lambda value: F.forall(fills, lambda x: (x["own"] != fill["own"]) | F.array_contains(x["doc"], value))),
            )

        return F.struct(
            F.get(F.get(found, F.lit(0))["shifts"], F.lit(0)).alias("at"),
            (F.size(found) / F.size(hits)).alias("covered"),
            let(fills, consistent).alias("consistent"),
        )

    places = F.sequence(F.lit(0), F.size(both["own_template"]) - 1)
    hits = F.transform(places, lambda place: F.struct(place.alias("place"), F.filter(shifts, lambda shift: stands(place, shift)).alias("shifts")))
    return let(hits, judged)


def leaked_questions(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(_doc, _hash, item_id, at, covered): the questions found in each text, with the word they begin at."""
    questions = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("question"))
    wanted = questions.select("item_id", "question", F.inline(_windows(F.col("question")))).withColumnRenamed("at", "place")
    # Within a sentence of a document the first word of a question looks like a name.
    within = questions.select("item_id", "question", F.inline(_windows(F.concat(F.lit("x "), "question")))).where("at = 1")
    wanted = wanted.unionByName(within.select("item_id", "question", F.lit(0).alias("place"), "hash")).distinct()
    wanted = stored(spark, wanted, "question_windows")
    texts = keyed_texts(documents)
    windows = texts.select(*KEY, F.inline(_windows(F.col("text"))))
    met = windows.join(wanted, "hash").select(*KEY, "item_id", "question", (F.col("at") - F.col("place")).alias("shift")).distinct()
    met = met.groupBy(*KEY, "item_id", "question").agg(F.sort_array(F.collect_list("shift")).alias("shifts"))
    met = stored(spark, met, "questions_met")

    both = F.struct(
        words_of(F.col("text")).alias("doc_words"),
        template_of(F.col("text")).alias("doc_template"),
        words_of(F.col("question")).alias("own_words"),
        template_of(F.col("question")).alias("own_template"),
    )

    def tried(both: Column) -> Column:
        alone = F.transform("shifts", lambda shift: F.array(shift))
        near = F.transform("shifts", lambda a: F.filter("shifts", lambda b: (b >= a) & (b < a + F.size(both["own_words"]))))
        together = F.filter(near, lambda shifts: F.size(shifts) > 1)
        return F.transform(F.concat(alone, together), lambda shifts: _laid(both, shifts))

    laid = texts.distinct().join(met, KEY).select(*KEY, "item_id", F.inline(let(both, tried)))
    found = laid.where((F.col("covered") >= COVERED) & F.col("consistent"))
    return found.groupBy(*KEY, "item_id").agg(F.min("at").alias("at"), F.max("covered").alias("covered"))


def drop_leaking_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no question of the benchmark."""
    leaks = stored(spark, leaked_questions(spark, documents, benchmark).select(*KEY).distinct(), "leaking_documents")
    return whole_rows(documents).join(leaks, KEY, "left_anti").select("_row.*")


def leaked_questions_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question, its place and the share of its words found."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = stored(spark, leaked_questions(spark, documents, read_table(spark, root, "benchmark")), "leaks")
    return with_key(documents).join(leaks, KEY).select("doc_id", "item_id", "at", "covered")
