"""Test the row-level helper functions."""

import csv
import math
import statistics
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tradepanel.functions import arrays, codes, csv_lines, errors, months, numbers


def apply_column_function(spark, function, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    [
        (codes.hs4_prefix, "STRING", {"010121": "0101", "01": "01", None: None}),
        (
            codes.hs4_pad,
            "STRING",
            {"101": "0101", "TOTAL": "TOTAL", "": "0000", None: None},
        ),
        (
            codes.normalize_flow,
            "STRING",
            {"Exports": "Export", "Imports": "Import", "x": "x"},
        ),
        (
            codes.is_single_partner,
            "STRING",
            {"W00": False, "S19": False, "XAV": True, None: True},
        ),
        (months.next_month_id, "INT", {202312: 202401, 202301: 202302}),
        (months.previous_month_id, "INT", {202401: 202312, 202312: 202311}),
        (months.month_id_of_date, "DATE", {date(2024, 2, 29): 202402}),
        (
            numbers.whole_number,
            "DOUBLE",
            {202101.0: 202101, 1.5: None, 1e12: None, math.inf: None},
        ),
        (
            numbers.parse_double,
            "STRING",
            {
                "-1e3": -1000,
                " 7": 7,
                "n.a.": None,
                "NaN": None,
                "1e999": None,
                "12d": None,
            },
        ),
    ],
)
def test_scalar_function(spark, function, data_type, expected):
    assert apply_column_function(spark, function, expected, data_type) == list(
        expected.values()
    )


def test_month_arithmetic_crosses_year_boundaries():
    assert months.shift_month(202501, -1) == 202412
    assert months.shift_month(202511, 14) == 202701
    assert months.month_range(202411, 202502) == [202411, 202412, 202501, 202502]


def test_parses_month_labels():
    labels = {
        "2021-M01": 202101,
        "y2025_m09": 202509,
        "2021-M13": None,
        "COUNTRY.ID": None,
    }
    assert {label: months.parse_month_label(label) for label in labels} == labels


def test_array_statistics_match_plain_python(spark):
    rng = Random(1)
    samples = [
        [float(rng.randint(-9, 9)) for _ in range(size)] for size in [*range(9)] * 5
    ]
    expr_builders = [
        arrays.median,
        arrays.mean,
        arrays.slope,
        lambda column: arrays.tail(column, 3),
    ]
    df = create_df(spark, [(items,) for items in samples], "items ARRAY<DOUBLE>")
    results = df.selectExpr(
        *[build_expr("items") for build_expr in expr_builders]
    ).collect()
    for items, (median, mean, slope, tail) in zip(samples, results):
        assert median == (statistics.median(items) if items else None)
        assert mean == (pytest.approx(statistics.mean(items)) if items else None)
        expected_slope = (
            np.polyfit(range(len(items)), items, 1)[0] if len(items) > 1 else 0
        )
        assert slope == pytest.approx(expected_slope, abs=1e-12)
        assert tail == items[-3:]


def test_split_fields_matches_csv_module(spark):
    rng = Random(2)
    lines = ["".join(rng.choices('a é",', k=rng.randint(1, 12))) for _ in range(3000)]
    # Skip lines with an unclosed quote, which would consume the following line.
    complete_lines = [
        line for line in lines if len(list(csv.reader([line, "next"]))) == 2
    ]
    expected = [
        [field or None for field in next(csv.reader([line]))] for line in complete_lines
    ]
    actual = apply_column_function(
        spark, csv_lines.split_fields, complete_lines, "STRING"
    )
    for line, actual_fields, expected_fields in zip(complete_lines, actual, expected):
        assert (
            actual_fields == expected_fields
            if is_strictly_quoted(line)
            else len(actual_fields) == len(expected_fields)
        )


def is_strictly_quoted(line):
    try:
        next(csv.reader([line], strict=True))
    except csv.Error:
        return False
    return True


def test_smape_is_maximal_for_infinite_forecast(spark):
    df = create_df(spark, [(100, math.inf), (100, 1e308)], "y DOUBLE, p DOUBLE")
    assert df.agg(errors.smape("p", "y")).first()[0] == 200


def test_smape_skips_rows_that_are_null_or_both_zero(spark):
    df = create_df(
        spark, [(100, 110), (0, 0), (0, 50), (None, 5)], "y DOUBLE, p DOUBLE"
    )
    assert df.agg(errors.smape("p", "y")).first()[0] == pytest.approx(
        104.7619, abs=1e-4
    )
