"""Patient register: visit and birth cohorts, ages, previews.

Input: ``patients`` (patientID, name, dateOfBirth, lastVisitDate), dates as
'yyyy-MM-dd' text.  Every job is a filter or projection over one table, so
each runs as a single scan with no shuffle, except the preview (a top-n) and
the distributions (one small aggregate).  Parameters default to a start date
of 2012-09-15, birth year 2011 and a maximum age of 18; ``as_of`` defaults to
the current date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import age_in_years, as_of_date, parse_date_midnight, parse_date_text, year_range
from quarry.operators import head_rows, strictly_between
from quarry.sources import read_csv, read_table
from quarry.sources.schemas import PATIENTS

VISIT_START = "2012-09-15"
BIRTH_YEAR = 2011
MAX_AGE = 18
PREVIEW_ROWS = 5


def parsed_patients(patients: DataFrame) -> DataFrame:
    """patientID, name (unchanged) and both dates parsed to midnight timestamps."""
    return patients.select(
        "patientID",
        "name",
        parse_date_midnight("dateOfBirth").alias("dateOfBirth"),
        parse_date_midnight("lastVisitDate").alias("lastVisitDate"),
    )


def recent_visits(patients: DataFrame, start: str = VISIT_START, as_of=None) -> DataFrame:
    """Patients last seen strictly after ``start`` and strictly before ``as_of``."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = as_of_date(as_of).cast("timestamp_ntz")
    return parsed_patients(patients).where(strictly_between("lastVisitDate", lo, hi))


def born_in_year(patients: DataFrame, year: int = BIRTH_YEAR) -> DataFrame:
    """Patients born in calendar ``year``.

    Written as a range test rather than ``year(date) == year``: on a table
    that stores the date typed, Parquet receives the range as a pushed filter
    and skips row groups; on text dates it is an ordinary filter.
    """
    return parsed_patients(patients).where(year_range("dateOfBirth", year))


def patient_ages(patients: DataFrame, as_of=None) -> DataFrame:
    """Every patient with their age in completed years at ``as_of``."""
    return parsed_patients(patients).withColumn("age", age_in_years("dateOfBirth", as_of))


def young_patients(patients: DataFrame, as_of=None, max_age: int = MAX_AGE) -> DataFrame:
    """Patients aged ``max_age`` or under (negative ages of future births included)."""
    return patient_ages(patients, as_of).where(F.col("age") <= max_age)


def patient_preview(patients: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` patients with the smallest ids, in id order."""
    return head_rows(parsed_patients(patients), "patientID", n)


def patient_age_distribution(patients: DataFrame, as_of=None) -> DataFrame:
    """Patients per age in completed years; unknown ages form their own row."""
    ages = patients.select(age_in_years(parse_date_text("dateOfBirth"), as_of).alias("age"))
    return ages.groupBy("age").agg(F.count(F.lit(1)).alias("patients"))


def patient_visit_year_counts(patients: DataFrame) -> DataFrame:
    """Patients per year of their last visit; unknown visits form their own row."""
    years = patients.select(F.year(parse_date_text("lastVisitDate")).alias("year"))
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("patients"))


def patient_cohorts(
    patients: DataFrame,
    as_of=None,
    start: str = VISIT_START,
    year: int = BIRTH_YEAR,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """One row per (cohort, patient) membership, with the patient's age.

    Cohorts: ``recent_visits``, ``born_in_year``, ``all_patients`` and
    ``young_patients``.  The table is scanned once; each row emits one
    output row per cohort it belongs to (an ``explode`` of the matching
    cohort names), so no union re-reads the input.
    """
    p = patient_ages(patients, as_of)
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = as_of_date(as_of).cast("timestamp_ntz")
    member = [
        (strictly_between("lastVisitDate", lo, hi), "recent_visits"),
        (year_range("dateOfBirth", year), "born_in_year"),
        (F.lit(True), "all_patients"),
        (F.col("age") <= max_age, "young_patients"),
    ]
    names = F.array(*[F.when(cond, F.lit(name)) for cond, name in member])
    return p.select(
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("cohort"), "patientID", "age"
    )


def cohort_previews(cohorts: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` members of each cohort by patientID (a per-cohort top-n).

    Spark plans the ``row_number() <= n`` filter with a partial group limit
    before the shuffle, so each task sends at most ``n`` rows per cohort even
    for the cohort holding every patient.
    """
    w = Window.partitionBy("cohort").orderBy(F.asc_nulls_last("patientID"))
    return cohorts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def read_patients_csv(spark: SparkSession, path: str) -> DataFrame:
    """The patient register as CSV with a header row and the declared column types."""
    return read_csv(spark, path, schema=PATIENTS, header=True, lossless=True)


def patient_cohorts_job(spark: SparkSession, patients_csv: str, as_of=None, show: bool = True) -> DataFrame:
    """The register job: read the CSV, build the cohorts, show the first rows of each, return them all."""
    cohorts = patient_cohorts(read_patients_csv(spark, patients_csv), as_of)
    if show:
        cohort_previews(cohorts).orderBy("cohort", "patientID").show(4 * PREVIEW_ROWS, truncate=False)
    return cohorts


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.


def recent_visits_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return recent_visits(read_table(spark, root, "patients"), as_of=as_of)


def born_in_year_at(spark: SparkSession, root: str, year: int = BIRTH_YEAR) -> DataFrame:
    return born_in_year(read_table(spark, root, "patients"), year)


def patient_ages_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return patient_ages(read_table(spark, root, "patients"), as_of)


def young_patients_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return young_patients(read_table(spark, root, "patients"), as_of)


def patient_preview_at(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return patient_preview(read_table(spark, root, "patients"), n)


def patient_age_distribution_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return patient_age_distribution(read_table(spark, root, "patients"), as_of)


def patient_visit_year_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return patient_visit_year_counts(read_table(spark, root, "patients"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

_D = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_DOB = _D.format(c="dateOfBirth")
_LAST = _D.format(c="lastVisitDate")
_AGE = (
    f"CAST(year(current_date) - year({_DOB}) - CASE WHEN month(current_date) * 100 + day(current_date) "
    f"< month({_DOB}) * 100 + day({_DOB}) THEN 1 ELSE 0 END AS INTEGER)"
)
_PARSED = f"patientID, name, CAST({_DOB} AS TIMESTAMP) AS dateOfBirth, CAST({_LAST} AS TIMESTAMP) AS lastVisitDate"

RECENT_VISITS_SQL = f"""
SELECT {_PARSED} FROM patients
WHERE {_LAST} > DATE '2012-09-15' AND {_LAST} < current_date
"""

BORN_IN_YEAR_SQL = f"SELECT {_PARSED} FROM patients WHERE year({_DOB}) = 2011"

PATIENT_AGES_SQL = f"SELECT {_PARSED}, {_AGE} AS age FROM patients"

YOUNG_PATIENTS_SQL = f"SELECT {_PARSED}, {_AGE} AS age FROM patients WHERE {_AGE} <= 18"

PATIENT_PREVIEW_SQL = f"SELECT {_PARSED} FROM patients ORDER BY patientID LIMIT 5"

PATIENT_AGE_DISTRIBUTION_SQL = f"SELECT {_AGE} AS age, count(*) AS patients FROM patients GROUP BY 1"

PATIENT_VISIT_YEAR_COUNTS_SQL = f"""
SELECT CAST(year({_LAST}) AS INTEGER) AS year, count(*) AS patients FROM patients GROUP BY 1
"""

PATIENT_COHORTS_SQL = f"""
SELECT 'recent_visits' AS cohort, patientID, {_AGE} AS age FROM patients
WHERE {_LAST} > DATE '2012-09-15' AND {_LAST} < current_date
UNION ALL SELECT 'born_in_year', patientID, {_AGE} FROM patients WHERE year({_DOB}) = 2011
UNION ALL SELECT 'all_patients', patientID, {_AGE} FROM patients
UNION ALL SELECT 'young_patients', patientID, {_AGE} FROM patients WHERE {_AGE} <= 18
"""
