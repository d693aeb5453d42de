"""Tests for queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, write_parquet
from tradepanel.functions.months import shift_month
from tradepanel.queries import preparation, quality, reporting
from tradepanel.sources import schemas

EARLY = datetime(2020, 1, 1)
LATE = datetime(2026, 1, 1)
REER_WIDE_SCHEMA = schemas.schema(
    **{c.name: c.dataType for c in schemas.REER_WIDE}, y2021_m02=schemas.DOUBLE
)


@pytest.fixture
def folder_of(tmp_path):
    def write_tables(**tables):
        for name, rows in tables.items():
            schema = (
                REER_WIDE_SCHEMA
                if name == "reer_wide"
                else getattr(schemas, name.upper())
            )
            write_parquet(tmp_path / f"{name}.parquet", rows, schema)
        return str(tmp_path)

    return write_tables


def make_customs_line(
    month, value, product="010121", partner="xav", flow="Exports", landed=EARLY
):
    return "QBA", month, flow, partner, "Name", product, value, None, landed


def make_extract_row(month, value, product="101", partner="XAV", qty=1, landed=EARLY):
    keys = {
        "reporter": "QBA",
        "period_id": month,
        "flow_desc": "Export",
        "partner_iso": partner,
    }
    return keys | {
        "cmd_code": product,
        "qty": qty,
        "primary_value": value,
        "landed_at": landed,
    }


def payload(day, rate):
    return day, "USD", 200, f'{{"rates": {{"OBA": {rate}}}}}', EARLY


def make_panel_rows(values_by_month, product="0101", first_row_no=0):
    rows = enumerate(values_by_month.items(), first_row_no)
    return [
        (row_no, "QBA", product, "XAV", "Export", month, value)
        for row_no, (month, value) in rows
    ]


def test_harmonizes_feeds_and_computes_product_trends(spark, folder_of):
    input_dir = folder_of(
        customs_lines=[
            make_customs_line(202301, 10),
            make_customs_line(202301, 5, "010199", "XAV"),
            make_customs_line(202302, None),
        ],
        extract_rows=[
            make_extract_row(202301, 99),
            make_extract_row(202201, 12),
            make_extract_row(202201, 10, "0101", "xav", landed=LATE),
            make_extract_row(202201, 50, qty=-1, landed=LATE),
            make_extract_row(202201, 70, partner="W00"),
            make_extract_row(202201, 70, "TOTAL"),
            make_extract_row(202202, 4),
        ],
    )
    assert collect_sorted_rows(
        preparation.harmonize_feeds(spark, input_dir), "feed", "month_id", "trade_value"
    ) == [
        ("customs", 202301, 15),
        ("customs", 202302, 0),
        ("extract", 202201, 10),
        ("extract", 202202, 4),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(reporting.product_trends(spark, input_dir))
    ] == [
        (202201, 10, None, None, 10),
        (202202, 4, None, None, 14),
        (202301, 15, 10, 0.5, 19),
        (202302, 0, 4, -1, 15),
    ]


def test_detects_outliers_and_series_gaps(spark, folder_of):
    # On a log2 scale, the median and the median absolute deviation (MAD) are both 1.
    values = {
        shift_month(202101, offset): value
        for offset, value in enumerate([1, 4] * 5 + [2])
    }
    input_dir = folder_of(
        trade_panel=make_panel_rows(values | {202202: 2, 202203: 128, 202205: None})
    )
    outliers = [
        row[4:] for row in collect_sorted_rows(quality.value_outliers(spark, input_dir))
    ]
    assert_same_rows(outliers, [(202203, 128, 2, 0.6745 * 6)])
    gaps = [
        row[4:] for row in collect_sorted_rows(quality.series_gaps(spark, input_dir))
    ]
    assert gaps == [(202112, 202201, 2), (202204, 202204, 1)]


def test_world_totals_reconcile_within_one_percent(spark, folder_of):
    rows = [
        make_extract_row(month, 100, partner="W00")
        for month in (202101, 202102, 202103)
    ]
    rows += [
        make_extract_row(202101, 95),
        make_extract_row(202101, 90, landed=LATE),
        make_extract_row(202101, 9, partner="S19"),
    ]
    rows += [make_extract_row(202102, 98, qty=-1), make_extract_row(202104, 1)]
    reconciled_df = quality.reconcile_world_totals(spark, folder_of(extract_rows=rows))
    assert collect_sorted_rows(
        reconciled_df, "month_id", "n_partners", "difference", "agrees"
    ) == [
        (202101, 2, 1, True),
        (202102, 1, 2, False),
        (202103, 0, 100, False),
    ]


def test_fx_check_flags_jumps_and_missing_or_non_positive_rates(spark, folder_of):
    month_ends = [
        date(2022, 12, 31),
        date(2023, 1, 31),
        date(2023, 2, 28),
        date(2023, 3, 31),
    ]
    issues_df = quality.fx_sanity_check(
        spark, folder_of(fx_payloads=map(payload, month_ends, [4, 5, 3.9, 0]))
    )
    issues = sorted(collect_sorted_rows(issues_df, "month_id", "issue"))
    assert issues[:3] == [
        (202302, "jump"),
        (202303, "not_positive"),
        (202304, "missing"),
    ]
    assert len(issues) == 22
