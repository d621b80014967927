"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedhouse.functions import text as T
from feedhouse.functions.arrays import array_literal, flatten_nested, split_array_literal
from feedhouse.functions.rows import content_uuid, row_json


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_title_cases(spark):
    cases = {
        " Sales Manager! ": "sales manager",
        "C++ / Java Dev": "c  java dev",
        "& Manager": " manager",
        "Café": "caf",
        "\t Engineer　": "engineer",
        "\x1cIntern\x1f": "intern",
        "???": "no data",
        "   ": "no data",
        None: "no data",
        "R&D Lead": "rd lead",
    }
    for raw, expected in cases.items():
        assert _one(spark, T.clean_title, raw) == expected, raw


def test_na_tokens_become_null(spark):
    for token in T.NA_TOKENS:
        assert _one(spark, T.na_to_null, token) is None
    assert _one(spark, T.na_to_null, " NA ") == " NA "


def test_parse_whole_number(spark):
    cases = {"12": 12, " 7 ": 7, "+5": 5, "-1": -1, "12.0": None, "1,204": None, "12k": None,
             "NA": None, "": None, "99999999999999999999": None, "9223372036854775807": 9223372036854775807}
    for raw, expected in cases.items():
        assert _one(spark, T.parse_whole_number, raw) == expected, raw


def test_header_names_and_tail(spark):
    rows = [("",), ("top related titles",), ("Top Related Titles",), ("my column name",), (" Pdl Count ",), ("title",)]
    df = spark.createDataFrame(rows, "h string").withColumn("i", F.lit(3))
    got = [(r["n"], r["t"]) for r in df.select(T.header_name("h", "i").alias("n"), T.is_tail_header("h").alias("t")).collect()]
    assert got == [("column_3", True), ("column_3", True), ("top_related_titles", False),
                   ("my_column_name", True), ("pdl_count", False), ("title", False)]


def test_staging_table_name(spark):
    assert _one(spark, T.staging_table_name, "my feed.v2.csv") == "my_feed"
    assert _one(spark, T.staging_table_name, "Partner Titles-2.csv") == "partner_titles_2"


def test_array_literal_round_trip(spark):
    arr = ["a", "b c", "vp, sales", "", "NULL", 'q"x', "back\\slash"]
    text = _one(spark, array_literal, arr, "v array<string>")
    assert text == '{a,"b c","vp, sales","","NULL","q\\"x","back\\\\slash"}'
    assert _one(spark, array_literal, [], "v array<string>") == "{}"
    assert _one(spark, split_array_literal, "{}") == []
    assert _one(spark, split_array_literal, '{a,"b c","vp, sales"}') == ["a", "b c", "vp", " sales"]
    assert _one(spark, split_array_literal, '{""}') == [""]


def test_flatten_nested(spark):
    df = spark.createDataFrame([([[" A "], ["b", None], None],)], "v array<array<string>>")
    got = df.select(flatten_nested("v", df.schema["v"].dataType).alias("r")).first()["r"]
    assert got == ["a", "b", None, None]


def test_content_uuid_and_json(spark):
    df = spark.createDataFrame([("engineer", 49), ("abc", None)], "t string, n int")
    rows = df.select(content_uuid("t", "n").alias("u"), row_json("t", "n").alias("j")).collect()
    assert rows[0]["u"] == "6a666d45-083c-5005-91a3-64f3cccdb601"
    assert rows[1]["j"] == '{"t":"abc","n":null}'
    one = spark.createDataFrame([("abc",)], "t string").select(content_uuid("t").alias("u")).first()["u"]
    assert one == "90015098-3cd2-4fb0-d696-3f7d28e17f72"
