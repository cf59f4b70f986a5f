"""Suggested department aliases, judged on aliases taken out of the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from govlens.operators.aliases import alignment, suggest_aliases
from govlens.plans import learning
from govlens.plans.common import table


def test_alignment():
    assert alignment("hr", "human resources") == 1
    assert alignment("comms", "communications") > 0.8
    assert alignment("hr", "hansard") < 0.8 and alignment("xr", "human resources") == 0 == alignment("hrz", "human resources")
    assert alignment("", "legal") == 0 == alignment("l", "")


def test_aliases_taken_out_are_suggested_again(spark, sf_small):
    aliases = table(spark, sf_small, "dept_aliases")
    gone = ["HR", "ITD", "IT Dept", "Comms", "Legal", "hansard svcs", "HBS", "Committees"]
    truth = {r.alias.lower(): r.department for r in aliases.where(F.col("alias").isin(gone)).collect()}
    typed = spark.createDataFrame([(f" {a.upper()} ",) for a in gone] * 2 + [("Zoo",), ("",), (None,), ("Finance",)], "department string")
    found = {r.spelling: r for r in suggest_aliases(typed, aliases.where(~F.col("alias").isin(gone))).collect()}
    assert {s: r.suggested_department for s, r in found.items()} == {**truth, "zoo": None}
    assert all(r.uses == 2 and 0.6 <= r.confidence <= 1 for s, r in found.items() if s != "zoo")


def test_unknown_spellings_of_the_exports(spark, odd_dir):
    known = {a.strip().lower() for r in table(spark, odd_dir, "dept_aliases").collect() for a in r}
    found = learning.department_alias_suggestions(spark, odd_dir).collect()
    typed = [r.department for name in ("license_assignments", "site_departments") for r in table(spark, odd_dir, name).collect()]
    keys = [d.strip().lower() for d in typed if d and d.strip()]
    assert {r.spelling: r.uses for r in found} == {k: keys.count(k) for k in set(keys) - known}
