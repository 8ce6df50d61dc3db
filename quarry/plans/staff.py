"""Staff records: directory export, roster merge, high-earner report.

Inputs: ``salaries`` (first, last, salary), ``skills`` (first, last,
technology) and two rosters (id, name, location).  Names are matched
exactly: case and spaces count, and null names never match.

Joins whose output multiplies repeated rows (every pair of matching rows
gives one output row) are computed on distinct rows with their repeat
counts, and the pairs are expanded only after the join.  The expansion is
spread over tasks in bounded chunks, so a value repeated millions of times
neither skews the join nor builds one huge array in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import earner_line
from quarry.sinks import write_json_lines, write_parquet, write_text
from quarry.sources import read_csv, read_json_concatenated
from quarry.sources.schemas import ROSTER, SALARIES, SKILLS, STAFF_DIRECTORY
from quarry.sources.tables import read_table

SALARY_BOUND = 100_000
ROSTER_KEYS = ("id", "name", "location")
# Copies emitted per task step when expanding repeat counts into rows.
EXPAND_CHUNK = 10_000
# Names that one task takes apart when looking for typing errors; each has a few dozen forms.
TASK_NAMES = 50_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, then drop the count.

    Large counts are first cut into chunks of at most ``chunk`` copies and the
    chunks are redistributed, so one hot row is expanded by many tasks.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col])
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_chunk", "_copy", count_col
    )


# ---------------------------------------------------------------------------
# Directory export


def last_names_sql(spark: SparkSession, directory: DataFrame, view: str = "staff_directory") -> DataFrame:
    """Every last name, repeats and nulls kept, selected in SQL over a registered view."""
    directory.createOrReplaceTempView(view)
    return spark.sql(f"SELECT last_name FROM {view}")


def staff_last_names_export(spark: SparkSession, directory_path: str, out: str) -> DataFrame:
    """Read the directory (back-to-back JSON objects), project last names in SQL, write JSON Lines."""
    directory = read_json_concatenated(spark, directory_path, STAFF_DIRECTORY)
    write_json_lines(last_names_sql(spark, directory), out)
    return spark.read.schema("last_name string").json(out)


# ---------------------------------------------------------------------------
# Roster merge


def merge_rosters(a: DataFrame, b: DataFrame, keys=ROSTER_KEYS) -> DataFrame:
    """Full outer join of two rosters on all their columns, join columns merged.

    A row with no null present ``m`` times in ``a`` and ``n`` times in ``b``
    gives ``m * n`` rows (``m`` or ``n`` if absent from the other side); rows
    holding a null never match and come out once per occurrence.  This is a
    join, not a set union.
    """
    keys = list(keys)
    ca = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    cb = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    joined = ca.join(cb, keys, "full")
    n = (F.coalesce("_m", F.lit(1)) * F.coalesce("_n", F.lit(1))).alias("_copies")
    return expand_counts(joined.select(*keys, n), "_copies")


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """A roster as headerless CSV with the declared columns id int, name, location."""
    return read_csv(spark, path, schema=ROSTER, header=False, lossless=True)


def roster_merge(spark: SparkSession, roster_a_csv: str, roster_b_csv: str, outputs: dict) -> DataFrame:
    """Convert both rosters to Parquet, merge them, write the merge; returns the merge read back.

    ``outputs`` maps ``roster_a``, ``roster_b`` and ``merge`` to folders,
    each replaced on a rerun.
    """
    for name, path in (("roster_a", roster_a_csv), ("roster_b", roster_b_csv)):
        write_parquet(read_roster_csv(spark, path), outputs[name])
    a = spark.read.parquet(outputs["roster_a"])
    b = spark.read.parquet(outputs["roster_b"])
    merged = merge_rosters(a, b).select(F.col("id").cast("long").alias("id"), "name", "location")
    write_parquet(merged, outputs["merge"])
    return spark.read.schema("id bigint, name string, location string").parquet(outputs["merge"])


def roster_location_counts(rosters: DataFrame) -> DataFrame:
    """Headcount per location over both rosters: distinct staff ids and rows."""
    return rosters.groupBy("location").agg(
        F.count_distinct("id").alias("staff"), F.count(F.lit(1)).alias("row_count")
    )


# ---------------------------------------------------------------------------
# High earners


def _earner_pairs(salaries: DataFrame, skills: DataFrame, bound: int) -> DataFrame:
    """Distinct (name, salary, technology) pairs of high earners with their pair counts."""
    paid = (
        salaries.where(F.col("salary") > bound)
        .groupBy("first", "last", "salary")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    tech = skills.groupBy("first", "last", "technology").agg(F.count(F.lit(1)).alias("_n"))
    return paid.join(tech, ["first", "last"]).withColumn("_pairs", F.col("_m") * F.col("_n"))


def high_earner_lines(salaries: DataFrame, skills: DataFrame, bound: int = SALARY_BOUND) -> DataFrame:
    """One 'first last,technology,salary' line per matching pair of salary and skill rows."""
    pairs = _earner_pairs(salaries, skills, bound).select(
        earner_line().alias("value"), "_pairs"
    )
    return expand_counts(pairs, "_pairs")


def high_earner_technology_summary(salaries: DataFrame, skills: DataFrame, bound: int = SALARY_BOUND) -> DataFrame:
    """Per technology: high-earner lines, their mean and top salary (no expansion needed)."""
    pairs = _earner_pairs(salaries, skills, bound)
    return pairs.groupBy("technology").agg(
        F.sum("_pairs").alias("lines"),
        (F.sum(F.col("salary").cast("long") * F.col("_pairs")) / F.sum("_pairs")).alias("average_salary"),
        F.max("salary").alias("max_salary"),
    )


def read_staff_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_csv(spark, path, schema=schema, header=True, lossless=True)


def high_earner_report(spark: SparkSession, salaries_csv: str, skills_csv: str, out: str) -> DataFrame:
    """Read both CSV files, write the high-earner lines as text; returns the lines read back."""
    lines = high_earner_lines(read_staff_csv(spark, salaries_csv, SALARIES), read_staff_csv(spark, skills_csv, SKILLS))
    write_text(lines, out)
    return spark.read.text(out)


def staff_name_typos(salaries: DataFrame, skills: DataFrame) -> DataFrame:
    """Names with a salary that no skill row has exactly, each with the skill names one typing error away.

    One error inserts, deletes or replaces one character in either the first or
    the last name.  Only names that share a form (:func:`_misspelt_forms`) are ever paired.
    """
    # Names are short and their forms many, so the number of tasks follows the names and not their size.
    parts = max(salaries.sparkSession.sparkContext.defaultParallelism, -(-(salaries.count() + skills.count()) // TASK_NAMES))
    paid = salaries.select("first", "last").na.drop().distinct()
    skilled = skills.select("first", "last").na.drop().distinct()
    missing = paid.join(skilled, ["first", "last"], "left_anti")
    ask = _misspelt_forms(missing.repartition(parts), whole="left", shortened="right").repartition(parts, "form")
    give = _misspelt_forms(skilled.repartition(parts), whole="right", shortened="left").repartition(parts, "form")
    give = give.withColumnsRenamed({"first": "skills_first", "last": "skills_last"})
    # Different forms may share a hash.
    one_error = ((F.col("last") == F.col("skills_last")) & (F.levenshtein("first", "skills_first") == 1)) | (
        (F.col("first") == F.col("skills_first")) & (F.levenshtein("last", "skills_last") == 1)
    )
    return ask.join(give, "form").where(one_error).select("first", "last", "skills_first", "skills_last").distinct()


def _misspelt_forms(names: DataFrame, whole: str, shortened: str) -> DataFrame:
    """(first, last, form): hashes of the forms that two names share if one typing error turns one into the other.

    A name as it stands equals what a longer one leaves without a character:
    ``whole`` and ``shortened`` label these, the other way round for the other names.
    Names of equal length meet where both leave out the character at the same place.
    """
    forms = []
    for changed, kept in (("first", "last"), ("last", "first")):
        places = F.when(F.char_length(changed) > 0, F.sequence(F.lit(1), F.char_length(changed)))
        places = F.coalesce(places, F.array().cast("array<int>"))

        def form(kind: str, at: Column, text: Column, changed=changed, kept=kept) -> Column:
            return F.xxhash64(F.lit(changed), F.lit(kind), at, text, F.col(kept))

        def without(at: Column, changed=changed) -> Column:
            text = F.col(changed)
            return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))

        forms += [
            F.array(form(whole, F.lit(0), F.col(changed))),
            F.transform(places, lambda at: form(shortened, F.lit(0), without(at))),
            F.transform(places, lambda at: form("replaced", at, without(at))),
        ]
    return names.select("first", "last", F.explode(F.array_distinct(F.concat(*forms))).alias("form"))


def roster_reconciliation(rosters: DataFrame) -> DataFrame:
    """Per staff id: which roster holds it, and whether its names or locations differ between them.

    An id may have several rows in a roster, so its sets of values are
    compared, null being a value too.  Each value is first reduced to whether
    either roster holds it; a set differs if one of its values stands in one
    roster only.  Whether names and locations differ is null for an id that
    one roster lacks.
    """
    values = F.explode(F.create_map(F.lit("name"), F.col("name"), F.lit("location"), F.col("location")))
    held = (
        rosters.where(F.col("roster").isin("inc", "mp") & F.col("id").isNotNull())
        .select("id", (F.col("roster") == "inc").alias("inc"), values.alias("field", "value"))
        .groupBy("id", "field", "value")
        .agg(F.bool_or("inc").alias("inc"), F.bool_or(~F.col("inc")).alias("mp"))
    )

    def differs(field: str) -> Column:
        return F.bool_or((F.col("field") == field) & (F.col("inc") != F.col("mp")))

    both = F.bool_or("inc") & F.bool_or("mp")
    return held.groupBy("id").agg(
        F.bool_or("inc").alias("in_inc"),
        F.bool_or("mp").alias("in_mp"),
        F.when(both, differs("name")).alias("name_differs"),
        F.when(both, differs("location")).alias("location_differs"),
    )


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.


def staff_name_typos_at(spark: SparkSession, root: str) -> DataFrame:
    return staff_name_typos(read_table(spark, root, "salaries"), read_table(spark, root, "skills"))


def roster_location_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return roster_location_counts(read_table(spark, root, "rosters"))


def high_earner_technology_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return high_earner_technology_summary(read_table(spark, root, "salaries"), read_table(spark, root, "skills"))


def roster_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    return roster_reconciliation(read_table(spark, root, "rosters"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

STAFF_LAST_NAMES_SQL = "SELECT last AS last_name FROM salaries"

ROSTER_MERGE_SQL = """
WITH a AS (SELECT id, name, location FROM rosters WHERE roster = 'inc'),
b AS (SELECT id, name, location FROM rosters WHERE roster = 'mp')
SELECT CAST(coalesce(a.id, b.id) AS BIGINT) AS id, coalesce(a.name, b.name) AS name,
       coalesce(a.location, b.location) AS location
FROM a FULL OUTER JOIN b ON a.id = b.id AND a.name = b.name AND a.location = b.location
"""

ROSTER_LOCATION_COUNTS_SQL = """
SELECT location, count(DISTINCT id) AS staff, count(*) AS row_count FROM rosters GROUP BY location
"""

HIGH_EARNER_LINES_SQL = """
SELECT concat_ws(',', concat_ws(' ', s.first, s.last), k.technology, CAST(s.salary AS VARCHAR)) AS value
FROM salaries s JOIN skills k ON s.first = k.first AND s.last = k.last
WHERE s.salary > 100000
"""

HIGH_EARNER_TECHNOLOGY_SUMMARY_SQL = """
SELECT k.technology, count(*) AS lines, avg(s.salary) AS average_salary, max(s.salary) AS max_salary
FROM salaries s JOIN skills k ON s.first = k.first AND s.last = k.last
WHERE s.salary > 100000 GROUP BY k.technology
"""

ROSTER_RECONCILIATION_SQL = """
WITH g AS (
  SELECT id, bool_or(roster = 'inc') AS in_inc, bool_or(roster = 'mp') AS in_mp,
         list_sort(list(DISTINCT coalesce('=' || name, '')) FILTER (WHERE roster = 'inc')) AS n1,
         list_sort(list(DISTINCT coalesce('=' || name, '')) FILTER (WHERE roster = 'mp')) AS n2,
         list_sort(list(DISTINCT coalesce('=' || location, '')) FILTER (WHERE roster = 'inc')) AS l1,
         list_sort(list(DISTINCT coalesce('=' || location, '')) FILTER (WHERE roster = 'mp')) AS l2
  FROM rosters WHERE roster IN ('inc', 'mp') AND id IS NOT NULL GROUP BY id)
SELECT id, in_inc, in_mp, CASE WHEN in_inc AND in_mp THEN n1 != n2 END AS name_differs,
       CASE WHEN in_inc AND in_mp THEN l1 != l2 END AS location_differs
FROM g
"""
