"""Batch jobs that read row files, run end to end on input files the tests write."""

from __future__ import annotations

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.plans import patients, reviews, sales, staff
from quarry.sinks import write_csv
from quarry.sources import read_table


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_staff_last_names_export(spark, out_dir):
    src = os.path.join(out_dir, "in", "employee.json")
    # Made-up staff directory: a shared last name, one with a space, and a missing one.
    names = [("Tove", "Berglund"), ("Iria", "Berglund"), ("Kofi", "van Dam"), ("Noor", None)]
    blocks = []
    for first, last in names:
        last_json = "null" if last is None else f'"{last}"'
        blocks.append(f'{{\n  "first_name": "{first}",\n  "last_name": {last_json}\n}}')
    write_lines(src, blocks)
    out = staff.staff_last_names_export(spark, src, os.path.join(out_dir, "out"))
    assert sorted(r.last_name or "" for r in out.collect()) == sorted(n or "" for _, n in names)


def test_high_earner_report(spark, out_dir):
    sal = os.path.join(out_dir, "in", "salary.csv")
    tech = os.path.join(out_dir, "in", "tech.csv")
    # Made-up staff: a salary at the bound, one just above it, a missing technology, a repeated pair, another case.
    write_lines(sal, ["first,last,salary", "Tove,Berglund,100000", "Kofi,van Dam,100001", "Noor,Aziz,240000"])
    write_lines(tech, ["first,last,technology", "Tove,Berglund,cobol", "Kofi,van Dam,fortran", "Kofi,van Dam,fortran",
                       "Noor,Aziz,", "noor,Aziz,ada"])
    lines = staff.high_earner_report(spark, sal, tech, os.path.join(out_dir, "out"))
    assert sorted(r.value for r in lines.collect()) == [
        "Kofi van Dam,fortran,100001", "Kofi van Dam,fortran,100001", "Noor Aziz,240000"
    ]


def test_roster_merge_job(spark, out_dir):
    a = os.path.join(out_dir, "in", "a.csv")
    b = os.path.join(out_dir, "in", "b.csv")
    write_lines(a, ["1,a,x", "1,a,x", "2,,y", "3,c,z"])
    write_lines(b, ["1,a,x", "1,a,x", "1,a,x", "2,,y", "4,d,w"])
    outputs = {k: os.path.join(out_dir, k) for k in ("roster_a", "roster_b", "merge")}
    merged = staff.roster_merge(spark, a, b, outputs)
    assert merged.count() == 10
    assert spark.read.parquet(outputs["roster_a"]).count() == 4
    assert dict(merged.dtypes)["id"] == "bigint"


def test_patient_cohorts_job(spark, out_dir):
    src = os.path.join(out_dir, "in", "patients.csv")
    # Made-up register; names keep their leading space.
    write_lines(src, ["patientID,name,dateOfBirth,lastVisitDate",
                      "71, Ann,1992-01-01,2012-09-15", "8, Bo,2011-03-03,2015-01-01",
                      "350, Cy,2011-12-31,2016-06-30", "29, Di,2008-02-29,2016-06-29",
                      "6400, Ed,1995-07-07,"])
    cohorts = patients.patient_cohorts_job(spark, src, as_of="2016-06-30", show=False)
    got = {(r.cohort, r.patientID, r.age) for r in cohorts.collect()}
    assert ("recent_visits", 8, 5) in got and ("recent_visits", 29, 8) in got
    assert not any(c == "recent_visits" and p in (71, 350, 6400) for c, p, _ in got)
    assert {p for c, p, _ in got if c == "born_in_year"} == {8, 350}
    assert {p for c, p, _ in got if c == "all_patients"} == {71, 8, 350, 29, 6400}
    assert {p for c, p, _ in got if c == "young_patients"} == {8, 350, 29}
    previews = patients.cohort_previews(cohorts, 2).collect()
    assert max(sum(1 for r in previews if r.cohort == c) for c in {r.cohort for r in previews}) == 2


def test_sales_report_and_statistics(spark, out_dir):
    base = os.path.join(out_dir, "in")
    write_lines(os.path.join(base, "products.csv"), ["product_id,price", "1,10", "2,51", "3,"])
    # Order ids unlike their positions; revenues 50, 51 and unknown.
    write_lines(os.path.join(base, "sales.csv"), ["order_id,product_id,seller_id,date,num_pieces_sold",
                                                  "30,1,7,2020-01-02,5", "10,2,8,2020-01-02,1",
                                                  "20,3,8,2020-01-03,6"])
    write_lines(os.path.join(base, "sellers.csv"), ["seller_id", "7", "8", "9"])
    outputs = {k: os.path.join(out_dir, k) for k in ("statistics", "unique_products", "sales")}
    counts = sales.sales_report(spark, *(os.path.join(base, f) for f in ("products.csv", "sales.csv", "sellers.csv")),
                                outputs)
    assert {r.output: r.row_count for r in counts.collect()} == {"statistics": 7, "unique_products": 2, "sales": 3}
    stats = {r.metric: r.value for r in spark.read.parquet(outputs["statistics"]).collect()}
    assert stats["best_order_id"] == 10 and stats["sellers_count"] == 3
    assert stats["best_seller_id"] == 8 and stats["worst_seller_id"] == 7
    assert {kind for name, kind in spark.read.parquet(outputs["sales"]).dtypes if name.endswith("_id")} == {"bigint"}
    labels = {r.order_id: r.profit_level for r in spark.read.parquet(outputs["sales"]).collect()}
    assert labels == {30: "low", 10: "high", 20: "low"}


def test_sales_metrics_row_keeps_large_ids_exact(spark):
    big = 2**53 + 1
    products = spark.createDataFrame([(1, 10)], "product_id long, price int")
    orders = spark.createDataFrame([(big, 1, 5, "2020-01-01", 9)], "order_id long, product_id long, seller_id long, "
                                   "date string, num_pieces_sold int")
    sellers = spark.createDataFrame([(5,)], "seller_id long")
    row = sales.sales_metrics_row(products, orders, sellers).first()
    assert row.best_order_id == big


def test_review_site_reports_all_outputs(spark, small_root, out_dir):
    names = {"business": "businesses", "user": "reviewers", "review": "reviews", "tip": "tips", "checkin": "checkins"}
    inputs = {}
    for key, table in names.items():
        inputs[key] = os.path.join(out_dir, "in", table)
        read_table(spark, small_root, table).write.json(inputs[key])
    outputs = {name: os.path.join(out_dir, "out", name) for name in reviews.REVIEW_SITE_OUTPUTS}
    first = {r.output: r.row_count for r in reviews.review_site_reports(spark, inputs, outputs, "2016-06-30").collect()}
    again = {r.output: r.row_count for r in reviews.review_site_reports(spark, inputs, outputs, "2016-06-30").collect()}
    assert first == again and len(first) == 9
    reviews_df = read_table(spark, small_root, "reviews")
    assert first["full_review"] == reviews_df.count()
    assert first["count_reviews"] == reviews_df.where(F.col("business_id").isNotNull()).select("business_id").distinct().count()
    assert first["elite_user"] == read_table(spark, small_root, "reviewers").count()
    assert first["worst_businesses"] == min(10, first["count_reviews"])
    elite = spark.read.csv(outputs["elite_user"], header=True)
    assert elite.columns == ["user_id", "years_since_elite"]
    users = read_table(spark, small_root, "reviewers")
    standalone = {
        "elite_reviews": (reviews.elite_review_counts(users, reviews_df), reviews.ELITE_REVIEW_COUNTS_SCHEMA),
        "worst_businesses": (reviews.worst_businesses(reviews_df), reviews.AVERAGE_STARS_SCHEMA),
        "best_businesses": (reviews.best_businesses(reviews_df), reviews.AVERAGE_STARS_SCHEMA),
        "count_reviews": (reviews.reviews_per_business(reviews_df), reviews.REVIEWS_PER_BUSINESS_SCHEMA),
        "most_useful": (reviews.most_useful_users(reviews_df), reviews.MOST_USEFUL_USERS_SCHEMA),
        "elite_user": (reviews.years_since_elite(users, "2016-06-30"), reviews.YEARS_SINCE_ELITE_SCHEMA),
    }
    for name, (expected, schema) in standalone.items():
        written = reviews.read_report_csv(spark, outputs[name], schema)
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str), name
    tips = spark.read.parquet(outputs["tip"])
    assert dict(tips.dtypes)["date"] == "timestamp_ntz"
    assert tips.where(F.col("date").isNotNull()).select(F.max(F.hour("date"))).first()[0] == 0


#: Made-up names that a careless reader or writer of CSV would damage.
ODD_NAMES = ['say "hi"', "one, two", "line\nbreak", "back\\slash", "", " padded ", "\0", 'a", b', "null"]


def odd_csv(spark, path, rows, schema, header=True):
    write_csv(spark.createDataFrame(rows, schema), path)
    if not header:
        lines = spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                                              ignoreTrailingWhiteSpace=False, nullValue="no such text")
        path += "_headerless"
        lines.write.csv(path, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def test_odd_names_survive_the_file_jobs(spark, out_dir):
    numbered = list(enumerate(ODD_NAMES))
    roster = odd_csv(spark, f"{out_dir}/roster", [(i, name, None) for i, name in numbered], "id int, name string, location string", False)
    located = odd_csv(spark, f"{out_dir}/located", [(i, name, name) for i, name in numbered], "id int, name string, location string", False)
    outputs = {k: f"{out_dir}/merge/{k}" for k in ("roster_a", "roster_b", "merge")}
    merged = staff.roster_merge(spark, roster, located, outputs).collect()
    assert sorted(map(str, merged)) == sorted(str(Row(id=i, name=n, location=x)) for i, n in numbered for x in (None, n))
    assert staff.roster_merge(spark, located, located, outputs).count() == len(numbered)

    paid = odd_csv(spark, f"{out_dir}/paid", [(name, "X", 200000) for name in ODD_NAMES], "first string, last string, salary int")
    able = odd_csv(spark, f"{out_dir}/able", [(name, "X", name) for name in ODD_NAMES], "first string, last string, technology string")
    lines = staff.high_earner_report(spark, paid, able, f"{out_dir}/lines").collect()
    assert "\n".join(sorted(r.value for r in lines if "break" not in r.value and "line" not in r.value)) == "\n".join(
        sorted(f"{name} X,{name},200000" for name in ODD_NAMES if "break" not in name)
    )

    register = odd_csv(spark, f"{out_dir}/register", [(i, name, "1990-01-01", "2015-01-01") for i, name in numbered],
                       "patientID long, name string, dateOfBirth string, lastVisitDate string")
    cohorts = patients.patient_cohorts_job(spark, register, as_of="2016-06-30", show=False).where("cohort = 'all_patients'")
    assert sorted((r.patientID, r.age) for r in cohorts.collect()) == [(i, 26) for i, _ in numbered]
    assert sorted(r.name for r in patients.read_patients_csv(spark, register).collect()) == sorted(ODD_NAMES)

    goods = odd_csv(spark, f"{out_dir}/goods", [(i, name, 60) for i, name in numbered], "product_id long, product_name string, price int")
    table = sales.read_sales_csv(spark, goods)
    assert sorted(map(tuple, table.collect())) == [(i, name, 60) for i, name in numbered]
