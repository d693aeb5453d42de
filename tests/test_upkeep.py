"""Tests for incremental table updates with revisions, late data, duplicates and interruptions."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_frame,
    list_data_files,
    create_df,
    collect_sorted_rows,
    write_parquet,
)
from tradepanel import workspace
from tradepanel.operators import customs
from tradepanel.plans import upkeep
from tradepanel.sources import schemas
from tradepanel.sources.stored_table import StoredTable


def make_record_version(month, product, value, landed_day):
    dimensions = ("Export", "xav", "Avia", product, "Goods")
    return (
        "QBA",
        "C",
        "M",
        None,
        None,
        month,
        *dimensions,
        1.0,
        value,
        datetime(2025, 1, landed_day),
    )


FIRST_BATCH = [
    make_record_version(202101, "101", 1, 1),
    make_record_version(202101, "102", 2, 1),
    make_record_version(202201, "101", 3, 1),
]
SECOND_BATCH = [
    make_record_version(202101, "0101", None, 2),
    make_record_version(202102, "0101", 4, 2),
]
EXPECTED_MERGED_ROWS = [
    (202101, "0101", None),
    (202102, "0101", 4),
    (202201, "0101", 3),
    (202101, "0102", 2),
]


def merge(spark, table_dir, *batches):
    store = upkeep.get_extract_store(spark, str(table_dir))
    for batch in batches:
        upkeep.upsert_delivery(store, create_df(spark, batch, schemas.EXTRACT_ROWS))
    return collect_sorted_rows(
        store.read(), "month_id", "product_id_hs4", "trade_value"
    )


def test_upsert_handles_out_of_order_duplicate_and_empty_batches(spark, tmp_path):
    assert (
        merge(spark, tmp_path, [], SECOND_BATCH, FIRST_BATCH, FIRST_BATCH)
        == EXPECTED_MERGED_ROWS
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table_dir = tmp_path / "table"
    unaffected_partition = tmp_path / "table/reporter=QBA/year=2022"
    merge(spark, table_dir, FIRST_BATCH)
    files_before = list_data_files(unaffected_partition)
    write_parquet(tmp_path / "second.parquet", SECOND_BATCH, schemas.EXTRACT_ROWS)
    upkeep.merge_extract_delivery(spark, f"{tmp_path}/second.parquet", str(table_dir))
    assert merge(spark, table_dir) == EXPECTED_MERGED_ROWS
    assert files_before and list_data_files(unaffected_partition) == files_before


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    merge(spark, tmp_path, FIRST_BATCH)

    def delete_partition_and_fail(*_):
        for path in list_data_files(tmp_path / "reporter=QBA/year=2021"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", delete_partition_and_fail)
        merge(spark, tmp_path, SECOND_BATCH)
    assert merge(spark, tmp_path, SECOND_BATCH) == EXPECTED_MERGED_ROWS


def test_late_line_backfills_partner_rows_and_rewrites_only_its_month(spark, tmp_path):
    early = datetime(2025, 2, 28)
    late = datetime(2025, 3, 1)
    initial_trades = [
        (202301, "0101", early),
        (202301, "0102", early),
        (202302, "0101", early),
    ]
    rows = [
        ("QBA", month, "Exports", "xav", "Avia", product, 1.0, None, landed_at)
        for month, product, landed_at in [*initial_trades, (202302, "0102", late)]
    ]
    lines_dir = tmp_path / "lines"
    table_dir = tmp_path / "table"

    def refresh(since):
        reports = upkeep.refresh_prepared_trade(
            spark, str(lines_dir), str(table_dir), since, None, 1
        )
        return collect_sorted_rows(
            reports["changes"], "month_id", "product_id_hs4", "change_type"
        )

    write_parquet(lines_dir / "early.parquet", rows[:3], schemas.CUSTOMS_LINES)
    refresh(date(2020, 1, 1))
    january_files = list_data_files(table_dir)
    write_parquet(lines_dir / "late.parquet", rows[3:], schemas.CUSTOMS_LINES)
    assert refresh(late.date()) == [
        (202302, "0101", "insert"),
        (202302, "0102", "insert"),
    ]
    assert refresh(late.date()) == []
    assert (
        january_files
        and list_data_files(table_dir / "reporter=QBA/month_id=202301") == january_files
    )
    expected_df = customs.prepare_trade(
        create_df(spark, rows, schemas.CUSTOMS_LINES), None, 1
    )
    assert_same_frame(upkeep.get_trade_store(spark, str(table_dir)).read(), expected_df)


def test_workspace_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_work_folder(
        spark, "run"
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
