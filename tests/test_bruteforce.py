"""Date expressions against plain-Python brute force on seeded random cases."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from quarry.functions import age_in_years, first_listed_year, latest_date_in_list, parse_date_text
from quarry.operators.selection import group_medians
from quarry.plans import staff

CASES = 2000


def python_age(born: dt.date, as_of: dt.date) -> int:
    return as_of.year - born.year - ((as_of.month, as_of.day) < (born.month, born.day))


def random_date(rng, lo=1900, hi=2030):
    start = dt.date(lo, 1, 1).toordinal()
    return dt.date.fromordinal(rng.randint(start, dt.date(hi, 12, 31).toordinal()))


def test_age_matches_python(spark):
    rng = random.Random(1)
    rows = [(random_date(rng).isoformat(), random_date(rng).isoformat()) for _ in range(CASES)]
    rows += [("2000-02-29", "2019-02-28"), ("2000-02-29", "2019-03-01"), ("2004-02-29", "2008-02-29")]
    df = spark.createDataFrame(rows, "b string, a string")
    got = df.select("b", "a", age_in_years(parse_date_text("b"), parse_date_text("a")).alias("age")).collect()
    for r in got:
        assert r.age == python_age(dt.date.fromisoformat(r.b), dt.date.fromisoformat(r.a)), r


def test_latest_date_in_list_matches_python(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(CASES):
        stamps = [dt.datetime(2010, 1, 1) + dt.timedelta(seconds=rng.randint(0, 400_000_000)) for _ in range(rng.randint(1, 12))]
        stamps += rng.sample(stamps, k=min(2, len(stamps)))
        rng.shuffle(stamps)
        tokens = [s.strftime("%Y-%m-%d %H:%M:%S") for s in stamps]
        if rng.random() < 0.1:
            tokens.insert(rng.randint(0, len(tokens)), "not a time")
        rows.append((", ".join(tokens),))
    got = spark.createDataFrame(rows, "s string").select("s", latest_date_in_list("s").alias("d")).collect()
    for r in got:
        parsed = [dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") for t in r.s.split(", ") if t != "not a time"]
        assert r.d == max(parsed).date(), r


def test_first_listed_year_matches_python(spark):
    rng = random.Random(3)
    pieces = ["2015", "2012", " 2019", "20", "None", "", "abcd", "12345", "2008 "]
    rows = [(",".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))),) for _ in range(CASES)] + [(None,)]
    got = spark.createDataFrame(rows, "e string").select("e", first_listed_year("e").alias("y")).collect()
    for r in got:
        first = None if r.e is None else r.e.split(",")[0].strip()
        expected = int(first) if first is not None and len(first) == 4 and first.isdigit() else None
        assert r.y == expected, r


def test_roster_merge_follows_the_multiplicity_law(spark):
    from collections import Counter

    from quarry.plans.staff import merge_rosters

    rng = random.Random(4)
    values = [(1, "a", "x"), (2, "b", "y"), (3, "c", None), (4, None, "z"), (5, "e", "w")]
    a_rows = [rng.choice(values) for _ in range(60)]
    b_rows = [rng.choice(values) for _ in range(45)]
    schema = "id int, name string, location string"
    got = Counter(tuple(r) for r in merge_rosters(spark.createDataFrame(a_rows, schema),
                                                 spark.createDataFrame(b_rows, schema)).collect())
    ca, cb = Counter(a_rows), Counter(b_rows)
    expected = Counter()
    for row in set(ca) | set(cb):
        if None in row:
            expected[row] = ca[row] + cb[row]
        elif ca[row] and cb[row]:
            expected[row] = ca[row] * cb[row]
        else:
            expected[row] = ca[row] or cb[row]
    assert got == expected


def one_error_apart(one: str, other: str) -> bool:
    short, long = sorted((one, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_one_typing_error_apart(spark):
    rng = random.Random(7)
    # Made-up names over few letters, so that many are one or two errors apart.
    names = lambda count: [tuple("".join(rng.choices("aé\U0001f600b", k=rng.randint(0, 4))) for _ in range(2)) for _ in range(count)]
    paid, able = names(300), names(300)
    salaries = spark.createDataFrame([*paid, *paid[:9], (None, "a"), ("a", None)], "first string, last string")
    skills = spark.createDataFrame([*able, *able[:9], (None, "a"), ("b", None)], "first string, last string")
    expected = {
        (*a, *b)
        for a in set(paid) - set(able)
        for b in set(able)
        if (a[1] == b[1] and one_error_apart(a[0], b[0])) or (a[0] == b[0] and one_error_apart(a[1], b[1]))
    }
    found = staff.staff_name_typos(salaries, skills).collect()
    assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected


def test_medians_of_any_whole_numbers(spark):
    rng = random.Random(8)
    rows = [(key, rng.choice([rng.randint(-(2**62), 2**62), rng.randint(-3, 3)])) for key in range(40) for _ in range(rng.randint(1, 30))]
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    frame = spark.createDataFrame([*rows, (1, None), (99, None)], "key long, value long")
    found = {row.key: (row["count"], row.median) for row in group_medians(spark, frame, "key", "value").collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        assert found[key][0] == len(values) and math.isclose(found[key][1], statistics.median(values), rel_tol=1e-12)
