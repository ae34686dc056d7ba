"""Edge-case tests for column expressions."""

import csv
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.functions.keys import (
    delivery_key,
    extract_month_from_key,
    extract_year_from_key,
    surrogate_key,
)
from shelflake.functions.parsing import parse_pack_grams, parse_date, parse_number
from shelflake.functions.text import (
    csv_fields,
    csv_headers,
    data_lines,
    first_line,
    tokenize_product_name,
    sql_literal,
)
from tests.odd_data import BOM, NBSP


def assert_expression_results(spark, expression, cases: dict):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(input_df.select("text", expression).collect()) == cases


def test_parse_number(spark):
    valid = {
        " 12.5 ": 12.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "-3": -3.0,
        "+7E-05": 7e-05,
    }
    invalid = dict.fromkeys(
        ["н/д", "", "-", ".", "1_000", "NaN", "inf", "1d", "0x1p3", "1\n", None]
    )
    assert_expression_results(
        spark, parse_number("text"), {**valid, **invalid, "1,5": None, "1 200": None}
    )
    lenient_only = {
        "1,5": 1.5,
        f"1{NBSP}200,5": 1200.5,
        "1 200": 1200.0,
        "1,200.5": None,
    }
    assert_expression_results(
        spark, parse_number("text", lenient=True), {**valid, **invalid, **lenient_only}
    )


def test_parse_date(spark):
    invalid = dict.fromkeys(
        [
            "2024-02-30",
            "2024-13-01",
            "2024-9-1",
            "2024-09",
            " 2024-09-01",
            "2024-09-01 00:00:00",
        ]
    )
    valid = {"2024-02-29": date(2024, 2, 29)}
    assert_expression_results(
        spark, parse_date("text"), {**invalid, **valid, "01.09.2024": None}
    )
    dotted_dates = {
        "01.09.2024": date(2024, 9, 1),
        "1.9.2024": None,
        "30.02.2024": None,
    }
    assert_expression_results(
        spark, parse_date("text", lenient=True), {**invalid, **valid, **dotted_dates}
    )


def test_parse_pack_grams(spark):
    valid = dict.fromkeys(
        ["70", "70.0", "70 г", "70гр", "70 ", "2x35", "2x0,035кг"], 70.0
    )
    assert_expression_results(
        spark,
        parse_pack_grams("text"),
        {
            **valid,
            **dict.fromkeys(["вес", " 70", "70  г", "70.", "x70", "70г\n", None]),
        },
    )


def test_year_and_month_come_from_the_last_matching_segment(spark):
    cases = {
        "2024/Ceptember/a": (2024, 9),
        "2023/2024/may/JUNE/a": (2024, 6),
        "2024/october/may": (2024, 5),
        "2024/october/1234": (1234, 10),
        "2024/09/a": (2024, None),
        "24/sept/20245": (None, None),
    }
    assert_expression_results(
        spark,
        extract_year_from_key("text"),
        {key: year for key, (year, _) in cases.items()},
    )
    assert_expression_results(
        spark,
        extract_month_from_key("text"),
        {key: month for key, (_, month) in cases.items()},
    )
    assert_expression_results(
        spark,
        extract_month_from_key("text", {"май": 5}),
        {"2024/Май/a": 5, "2024/may/a": None},
    )


def test_delivery_key(spark):
    invalid = dict.fromkeys(
        [
            "a_may_2024.CSV",
            "a_2024.csv",
            "a_b_may_2024.csv",
            "a__2024.csv",
            "a_may_2024.csv\n",
        ]
    )
    assert_expression_results(
        spark,
        delivery_key("text"),
        {**invalid, "a b+_May_24.csv": "24/May/a b+", "$1_x_y.csv.csv": "y.csv/x/$1"},
    )


def test_line_and_header_parsing(spark):
    assert_expression_results(
        spark,
        first_line("text"),
        {f"{BOM}\n \r\n a,b \r\nc": " a,b ", "": None, f"{BOM}\n ": None},
    )
    assert_expression_results(
        spark, data_lines("text"), {"h\r\n\r\n1\n \nh": ["1", "h"], "h": [], "": []}
    )
    assert_expression_results(
        spark, csv_headers("text"), {',a ,"b, c",': ["_c0", "a ", "b, c", "_c3"]}
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('aя ,"\\', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert_expression_results(
        spark, csv_fields("text"), dict(zip(buffer.getvalue().splitlines(), expected))
    )


def test_tokenize_product_name_lowercases_and_transliterates(spark):
    cases = {
        "ЩЁЛК ЧИПС.70г": ["schelk", "chips", "70"],
        "Schelk, schelk 5 гр": ["schelk", "5"],
    }
    assert_expression_results(spark, tokenize_product_name("text"), cases)


def test_surrogate_keys_do_not_collide_for_similar_inputs(spark):
    pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("N", None),
        ("a", "bc"),
        ("ab", "c"),
        ("1:a", ""),
    ]
    keys_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(surrogate_key("a", "b"))
        .dropna()
    )
    assert keys_df.distinct().count() == len(pairs)


def test_sql_literal_prevents_injection_and_variable_substitution(spark):
    for value in ["it's", "\\", "\\' OR 1=1 --", "${spark.app.name}", "%_", None, -5]:
        assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value
