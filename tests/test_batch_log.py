"""Test that stored batches stay readable and file counts stay bounded at high key cardinality."""

from dataclasses import replace

from tests.support import list_data_files, collect_sorted_rows, write_parquet
from tradepanel.plans import watching
from tradepanel.sources import schemas
from tradepanel.streaming import forecasts
from tradepanel.streaming.batch_log import BatchLog


def test_lookup_handles_thousands_of_partition_keys(spark, tmp_path):
    stored_df = spark.range(-1, 2)
    log = BatchLog(spark, str(tmp_path), stored_df.schema, ["id"])
    log.add(stored_df, 0)
    assert collect_sorted_rows(log.related(spark.range(20_000), 1)) == [(0,), (1,)]


def test_existing_rows_are_readable_after_setting_partition_limit(spark, tmp_path):
    stored_df = spark.range(6)
    log = BatchLog(spark, str(tmp_path), stored_df.schema, ["id"])
    log.add(stored_df, 0)
    assert collect_sorted_rows(
        replace(log, max_parts=128).related(stored_df, 1)
    ) == collect_sorted_rows(stored_df)


def test_history_file_count_is_bounded_with_many_partners(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(forecasts, "HISTORY_PARTS", 4)
    rows = [(i, "QBA", "0101", f"X{i}", "Export", 202101, 5.0) for i in range(500)]
    write_parquet(tmp_path / "arrivals/panel.parquet", rows, schemas.TRADE_PANEL)
    reports = watching.watch_panel(
        spark, f"{tmp_path}/arrivals", f"{tmp_path}/job", 202101
    )
    (result_df,) = reports.values()
    assert collect_sorted_rows(result_df, "base") == [(5.0,)] * 500
    assert len(list_data_files(tmp_path / "job/history")) == 4
