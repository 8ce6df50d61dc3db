"""Names one typing error apart, dealt over many tasks."""

from __future__ import annotations

from quarry.plans import staff


def test_forms_are_short_and_matches_exact(spark, monkeypatch):
    monkeypatch.setattr(staff, "TASK_NAMES", 1)
    salaries = spark.createDataFrame([("Ana", "Li", 1), ("Éva", "Ko", 1), ("Bo", "Yi", 1)], "first string, last string, salary int")
    skills = spark.createDataFrame([("Anna", "Li", ""), ("Eva", "Ko", ""), ("Ob", "Yi", "")], "first string, last string, technology string")
    found = {tuple(row) for row in staff.staff_name_typos(salaries, skills).collect()}
    assert found == {("Ana", "Li", "Anna", "Li"), ("Éva", "Ko", "Eva", "Ko")}
    assert dict(staff._misspelt_forms(salaries, "left", "right").dtypes)["form"] == "bigint"
