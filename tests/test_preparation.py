"""Tests for preparation and enrichment against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support import create_df, collect_sorted_rows
from tradepanel.operators import customs, rankings
from tradepanel.sources import schemas

LANDED_AT = datetime(2025, 1, 1)


def make_customs_line(product, value=1.0, flow="Exports", partner="xav", name="Avia"):
    return ("QBA", 202301, flow, partner, name, product, value)


def make_extract_row(product, flow="Export", qty=1.0):
    return {
        "reporter": "QBA",
        "period_id": 202101,
        "flow_desc": flow,
        "partner_iso": "XAV",
        "cmd_code": product,
        "qty": qty,
    }


def test_prepare_trade_aggregates_joins_names_and_applies_exclusive_threshold(spark):
    lines = [
        make_customs_line("010121", 5.0),
        make_customs_line("010121", 5.0),
        make_customs_line("010129", -3.0),
        make_customs_line("020110", None, flow="Imports"),
        make_customs_line("030110", name=None),
        make_customs_line("010121", partner="xbb"),
    ]
    hs4_names = [
        (1, "0101", "Old"),
        (7, "0101", "Horses"),
        (2, "0201", "Beef"),
        (3, "0201", None),
    ]
    prepared_df = customs.prepare_trade(
        create_df(spark, lines, schemas.CUSTOMS_LINES),
        create_df(spark, hs4_names, schemas.HS4_NAMES),
        1,
    )
    assert collect_sorted_rows(prepared_df) == [
        ("QBA", 202301, "Exports", "xav", "Avia", "0101", 7.0, 2, "Horses"),
        ("QBA", 202301, "Imports", "xav", "Avia", "0201", 0.0, 2, None),
    ]


def test_tied_partners_are_ranked_by_name_then_code(spark):
    partners = [("xcc", "Alba"), ("xaa", "Bora"), ("xbb", "Alba")]
    lines = [
        make_customs_line("0101", partner=code, name=name) for code, name in partners
    ]
    ranked_df = rankings.top_partners_monthly(
        create_df(spark, lines, schemas.CUSTOMS_LINES), count=2
    )
    assert collect_sorted_rows(ranked_df, "country_id", "partner_rank") == [
        ("xbb", 1),
        ("xcc", 2),
    ]
