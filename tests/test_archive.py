"""Archived CSV lines become staged readings, or are set aside."""

from __future__ import annotations

import os
import re
from datetime import date

from loadprofile.plans import changed_files
from loadprofile.plans.archive import REJECTED_FOLDERS, inferred_types, parsed, stage_lines
from loadprofile.plans.changed_files import  stage_changes
from loadprofile.schemas import RAW_LINES, SLOTS

HEADER = ",".join(["day", "LCLid", *SLOTS, "note"])
SHORT = ",".join(["day", "LCLid", *SLOTS[1:]])


def _line(day="2023-04-01", lclid="MAC000000001", first="0.5", rest=",0.1" * 47, note=",x"):
    return f"{day},{lclid},{first}{rest}{note}"


def test_types_are_inferred_from_every_value(spark):
    # Made-up lines; each column but the first holds one value that widens it.
    header = 'Id,"Day",n,x,"t"'
    lines = ["1,2024-01-01,5,1.5,a", '2,2024-02-30,9223372036854775808,1e3,"b, ""c"""', "-3,2024-01-02,+7,,", "1,2,3", "1,2024-01-01,5,1.5, a"]
    rows = inferred_types(spark.createDataFrame([("f", header, x) for x in lines] + [("g", "X", "7")], RAW_LINES)).collect()
    assert {tuple(r) for r in rows} == {
        ("id", "bigint", "bigint", 4, "-3"), ("day", "date", "string", 3, "2024-01-01"), ("day", "string", "string", 1, "2024-02-30"),
        ("n", "bigint", "double", 3, "+7"), ("n", "double", "double", 1, "9223372036854775808"),
        ("x", "double", "double", 3, "1.5"), ("x", "empty", "double", 1, None), ("x", "bigint", "double", 1, "7"),
        ("t", "string", "string", 3, " a"), ("t", "empty", "string", 1, None)}


def _same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_changed_lines_are_parsed_once(spark, scratch, monkeypatch):
    # Made-up lines, one of them cut off.
    lines = spark.createDataFrame([("a", HEADER, _line()), ("a", HEADER, "cut off"), ("b", HEADER, _line())], RAW_LINES)
    seen = []
    monkeypatch.setattr(changed_files, "parsed", lambda some: seen.append(some) or parsed(some))
    stage_changes(lines, f"{scratch}/now")
    assert sum(some.count() for some in seen) == 3
    # All slots are cast at once.
    assert parsed(lines)._jdf.queryExecution().optimizedPlan().toString().count("as array<double>") == 1


def test_many_files_share_headers_and_folders(spark, scratch):
    # Made-up lines, each cut off and in a file of its own.
    lines = spark.createDataFrame([(f"{i}.csv", HEADER, "cut off") for i in range(200)], RAW_LINES)
    stage_lines(lines, f"{scratch}/staged", f"{scratch}/rejected")
    assert len([d for d in os.listdir(f"{scratch}/rejected") if "=" in d]) <= REJECTED_FOLDERS
    assert spark.read.parquet(f"{scratch}/rejected").select("file").distinct().count() == 200
    plan = parsed(lines).where("accepted")._jdf.queryExecution().optimizedPlan().toString()
    # One look at the header and one at the line, whatever the number of columns.
    assert plan.count("regexp_extract_all") == 2 and "strategy=broadcast" in plan


def test_values_are_counted_without_sorting_them_all(spark):
    lines = spark.createDataFrame([("f", "id,t", "1,a")], RAW_LINES)
    plan = inferred_types(lines)._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[column_name#\d+, value#\d+\]", plan.replace("Object", ""))
