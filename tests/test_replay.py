"""Tests for the point-in-time cases and baselines computed during deadline replay."""

import random
import re
from datetime import datetime

from tests.support import (
    assert_same_frame,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tradepanel.functions.months import shift_month
from tradepanel.operators import baseline, replay
from tradepanel.sources import schemas


def test_case_history_is_computed_once(spark, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    key = {"reporter": "QBA", "trade_flow_name": "Exports", "country_id": "xav"}
    base_line = key | {"product_id": "010101", "trade_value": 5.0}
    lines = [
        base_line
        | {"month_id": 202100 + month, "landed_at": datetime(2021, month + 2, 1)}
        for month in range(1, 6)
    ]
    feeds = create_df(spark, lines, schemas.CUSTOMS_LINES), create_df(
        spark, [], schemas.EXTRACT_ROWS
    )
    replay_df = replay.replay_deadlines(*feeds, 202101, [202102, 202105])
    assert get_physical_plan(replay_df).count(".known_from <=") == 1
    assert collect_sorted_rows(replay_df) == [
        ("QBA", 202105, 202103, 1, 0.0, 0.0, False)
    ]


def make_customs_line(month_id, value, landed_month, **overrides):
    key = {"reporter": "QBA", "trade_flow_name": "Exports", "country_id": "xav"}
    fields = {"product_id": "010101", "month_id": month_id, "trade_value": value}
    return key | fields | {"landed_at": datetime(2021, landed_month, 5)} | overrides


def make_extract_row(month_id, value, landed_month):
    key = {
        "reporter": "QBA",
        "flow_desc": "Export",
        "partner_iso": "XAV",
        "cmd_code": "101",
    }
    fields = {"period_id": month_id, "primary_value": value, "qty": 1.0}
    return key | fields | {"landed_at": datetime(2021, landed_month, 5)}


def build_known_cases(spark, lines, extracts, target_months):
    feeds = create_df(spark, lines, schemas.CUSTOMS_LINES), create_df(
        spark, extracts, schemas.EXTRACT_ROWS
    )
    return replay.build_point_in_time_cases(*feeds, 202101, target_months)


def test_plan_hash_aggregates_lines_and_sorts_series_once(spark):
    cases_df = build_known_cases(
        spark,
        [make_customs_line(202101, 1.0, 2)],
        [make_extract_row(202103, 2.0, 4)],
        [202103],
    )
    plan = get_physical_plan(cases_df)
    assert re.search(r"HashAggregate.*partial_sum\(line_value", plan)
    assert not re.search(r"SortAggregate.*sum\(line_value|ObjectHashAggregate", plan)
    assert plan.split("Exchange")[0].count("Sort [") == 1
    assert plan.count("Scan") == 2


def test_builds_cases_from_overlapping_feeds_with_duplicates_and_nulls(spark):
    lines = [
        *[make_customs_line(202101, 5.0, 2)] * 2,
        make_customs_line(202101, 1.0, 5),
        make_customs_line(202101, 99.0, 2, country_id=None),
        make_customs_line(202102, None, 5),
        make_customs_line(202104, 7.0, 5),
        make_customs_line(202104, 3.0, 5, reporter=None),
    ]
    extracts = [
        make_extract_row(202101, 50.0, 2),
        *[make_extract_row(202102, value, 3) for value in (20.0, 21.0, 21.0, None)],
        make_extract_row(202103, 30.0, 4),
        make_extract_row(202103, None, 5),
        make_extract_row(202104, 70.0, 5),
        make_extract_row(202105, 8.0, 6),
        make_extract_row(202105, 6.0, 9),
        make_extract_row(202106, None, 7),
    ]
    cases_df = build_known_cases(spark, lines, extracts, [202104, 202105, 202106])
    assert collect_sorted_rows(
        cases_df, "reporter", "month_id", "amounts", "months", "y_true"
    ) == [
        ("QBA", 202104, [10.0, 21.0, 30.0], [202101, 202102, 202103], 7.0),
        ("QBA", 202105, [11.0, 0.0, None, 7.0], [202101, 202102, 202103, 202104], 6.0),
        (None, 202104, [], [], 3.0),
    ]


def test_empty_feeds_produce_no_cases(spark):
    assert collect_sorted_rows(build_known_cases(spark, [], [], [202104])) == []


def test_batched_baselines_match_row_wise_baselines(spark):
    rng, rows = random.Random(2), []
    for case_no in range(3000):
        offsets = sorted(
            rng.sample(range(57), rng.choice([rng.randrange(15), case_no % 58]))
        )
        typical_values = [
            float(rng.randrange(1, 10**digits)) for digits in (1, 3, 3, 3, 4, 9)
        ]
        value_pool = rng.sample(
            [None, 0.0, 0.0, -1.0, -2.0, -40.0, *typical_values], rng.randint(1, 8)
        )
        months = [shift_month(202101, offset) for offset in offsets]
        rows.append(
            (
                case_no,
                months,
                rng.choices(value_pool, k=len(offsets)),
                202601 + case_no % 12,
            )
        )
    schema = "case_no INT, months ARRAY<INT>, amounts ARRAY<DOUBLE>, month_id INT"
    batched_df, row_wise_df = (
        baseline.with_baseline(create_df(spark, rows, schema), batched=is_batched).drop(
            "months", "amounts"
        )
        for is_batched in (True, False)
    )
    assert_same_frame(batched_df, row_wise_df)
