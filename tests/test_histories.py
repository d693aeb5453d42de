"""Test collecting series histories from wide rows with exogenous columns."""

from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tradepanel.operators import series
from tradepanel.sources import schemas


def test_collect_histories_shuffles_once_and_keeps_first_row_per_month(spark):
    records = [(4, 202102, 7.0), (3, 202101, 1.0), (1, 202101, None), (2, 202102, 9.0)]
    rows = [
        (row_no, "QBA", "0101", "XAV", "Export", *observation)
        for row_no, *observation in records
    ]
    panel_df = create_df(spark, rows, schemas.TRADE_PANEL).selectExpr(
        "*", "-row_no AS reer"
    )
    histories_df = series.collect_histories(panel_df, ["reer"]).select(
        "months", "amounts", "exog"
    )
    assert get_physical_plan(histories_df).count("Exchange ") == 1
    assert collect_sorted_rows(histories_df) == [
        ([202101, 202102], [None, 9.0], [[-1.0], [-2.0]])
    ]
