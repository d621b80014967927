"""A small title file, built in the test, through staging, warehouse rows and the views."""

from __future__ import annotations

import csv
import io

from feed_builder import landing, tables
from pyspark.sql import functions as F

from feedhouse.operators import audit, views, warehouse
from feedhouse.operators.staging import stage_title_feed

GOLDEN = '''title,pdl count,top related titles,,
Sales Manager,100,Manager, Account Manager ,Director
 sales manager! ,999,manager,VP Sales,
Engineer,49,Developer,MANAGER,
C++ / Java Dev,40,c++ developer,,
Intern,7,,,
???,5,Assistant,,
,3,assistant,Clerk,NA
Owner,20,"Founder, CEO",,
'''


def _golden_tables(spark):
    records = list(csv.reader(io.StringIO(GOLDEN)))
    header, body = records[0], records[1:]
    return tables(spark, [landing(1, "title_feed.csv", header, body)])


def test_staging_rows(spark):
    files, rows = _golden_tables(spark)
    prof = audit.file_profile(files, rows)
    got = {r["title"]: (r["pdl_count"], r["top_related_titles"])
           for r in stage_title_feed(prof, rows).collect()}
    assert got == {
        "c  java dev": (40, ["c++ developer"]),
        "engineer": (49, ["developer", "manager"]),
        "intern": (7, []),
        "no data": (5, ["assistant", "clerk"]),
        "owner": (20, ["founder, ceo"]),
        "sales manager": (100, ["account manager", "director", "manager", "vp sales"]),
    }


def test_warehouse_rows_and_views(spark):
    files, rows = _golden_tables(spark)
    staged = stage_title_feed(audit.file_profile(files, rows), rows)
    parents = warehouse.job_titles(staged).select("job_title", F.col("pdl_count").cast("int"))
    children = warehouse.related_titles(staged)
    assert parents.count() == 6
    assert children.count() == 10
    assert sorted(r["id"] for r in children.collect()) == list(range(1, 11))
    top = [(r["job_title"], r["count"]) for r in views.top_related_titles(parents, children).collect()]
    assert top == [("sales manager", 4), ("engineer", 2), ("no data", 2), ("c  java dev", 1),
                   ("owner", 1), ("intern", 0)]
    assert views.manager_titles(parents, children).collect()[0]["avg_pdl_count"] == 75
    assert warehouse.load_violations(staged, parents.limit(0), children.limit(0)).count() == 0
    again = warehouse.load_violations(staged, parents, children)
    assert {r["check"] for r in again.collect()} == {"duplicate_title"}
    assert again.count() == 6


def test_manager_view_without_match_is_empty(spark):
    parents = spark.createDataFrame([("a", 1)], "job_title string, pdl_count int")
    children = spark.createDataFrame([(1, "a", "sales manager")], "id bigint, job_title string, related_title string")
    assert views.manager_titles(parents, children).count() == 0


def test_audit_statuses(spark):
    header = ["title", "pdl count", "top related titles", ""]
    landings = [
        landing(1, "good.csv", header, [["A", "1", "x", "y"]]),
        landing(2, "deep.csv", header, [["A", "1"]], path="imports/sub/deep.csv"),
        landing(3, "upper.CSV", header, [["A", "1"]]),
        landing(4, "_hidden.csv", header, [["A", "1"]]),
        landing(5, "zero.csv", None, []),
        landing(6, "notitle.csv", ["name", "pdl count"], [["A", "1"]]),
        landing(7, "long.csv", header, [["A", "1", "x", "y", "z"]]),
        landing(8, "empty.csv", header, []),
        landing(9, "good.csv", header, [["B", "2", "x"]]),
    ]
    files, rows = tables(spark, landings, extra_rows=[(1, 1, ["A", "1", "x", "y"])])
    got = {r["file_id"]: (r["status"], r["n_records"], r["n_short"], r["replaced"], r["table_name"])
           for r in audit.feed_load_audit(audit.file_profile(files, rows)).collect()}
    assert got == {
        1: ("loaded", 1, 0, True, "good"),
        2: ("skipped_path", 1, 1, False, None),
        3: ("skipped_name", 1, 1, False, None),
        4: ("skipped_name", 1, 1, False, None),
        5: ("rejected_zero_bytes", 0, 0, False, None),
        6: ("rejected_no_title", 1, 0, False, None),
        7: ("rejected_long_record", 1, 0, False, None),
        8: ("skipped_empty", 0, 0, False, None),
        9: ("loaded", 1, 1, False, "good"),
    }
