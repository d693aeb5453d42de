"""Check that streaming output is independent of micro-batch boundaries and job restarts."""

from datetime import datetime
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward_data import build_extract_files
from tests.support import (
    assert_same_table,
    list_data_files,
    create_duckdb_views,
    collect_sorted_rows,
    write_files,
    write_parquet,
)
from tradepanel.plans import watching
from tradepanel.queries import streams_sql
from tradepanel.sources import schemas
from tradepanel.sources.csv_tables import UnreadableFileError


def delete_last_commit(job_dir):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = job_dir / "checkpoint/commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_new_row_writes_only_one_row_and_one_forecast(spark, small_dir, tmp_path):
    input_dir = tmp_path / "arrivals"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    rows = pq.read_table(f"{small_dir}/trade_panel.parquet").sort_by(
        [("month_id", "descending")]
    )
    for name, batch in (("backlog", rows[1:]), ("latest", rows[:1])):
        existing_files = set(list_data_files(job_dir))
        pq.write_table(batch, input_dir / f"{name}.parquet")
        watching.watch_panel(spark, str(input_dir), str(job_dir), 202101)
    assert [
        pq.read_metadata(path).num_rows
        for path in set(list_data_files(job_dir)) - existing_files
    ] == [1, 1]


def test_csv_input_is_rejected_before_stream_starts(spark, tmp_path):
    write_files(tmp_path / "arrivals", {"QBA_2023.csv": "month_id\n"})
    with pytest.raises(
        UnreadableFileError, match="QBA_2023.csv: this job watches Parquet"
    ):
        watching.watch_deliveries(spark, f"{tmp_path}/arrivals", f"{tmp_path}/job")


def test_ingests_files_exactly_once_and_reports_skipped_files(
    spark, awkward_dir, tmp_path
):
    drop_folder = tmp_path / "drop"
    job_dir = tmp_path / "job"
    for batch_index in range(2):
        files = {
            name: data
            for name, data in build_extract_files().items()
            if crc32(data) % 2 == batch_index
        }
        write_files(drop_folder, files)
        if batch_index == 1:
            delete_last_commit(job_dir)
        reports = watching.watch_drop_folder(spark, str(drop_folder), str(job_dir))
    expected = create_duckdb_views(awkward_dir).sql(streams_sql.YEARLY_TABLE_CONTENTS)
    assert_same_table(reports["tables"].toArrow(), expected.to_arrow_table())
    assert collect_sorted_rows(
        reports["skipped_files"], "file_name", "skip_reason"
    ) == [
        ("QBA_X_202503_HS4.csv", "a line ends inside quotes"),
        ("QBA_X_202504_HS4.csv", "no qty column"),
        ("QBA_X_202506_HS4.csv", "no header line"),
        ("QBA_X_202507_HS4.csv", "no qty column"),
    ]


def test_retracting_only_actual_removes_reporter_score(spark, tmp_path):
    key = ("QBA", "XAV", "0101", "Export")
    landed_at = datetime(2025, 12, 1)
    write_parquet(
        tmp_path / "entries.parquet", [(1, "entry", *key, "5")], schemas.SUBMISSION_ROWS
    )

    def publish_and_score(row_no, value):
        actuals = [(row_no, *key, value, landed_at)]
        write_parquet(
            tmp_path / f"arrivals/{row_no}.parquet", actuals, schemas.PUBLISHED_ACTUALS
        )
        paths = [
            f"{tmp_path}/{name}" for name in ("arrivals", "entries.parquet", "job")
        ]
        return collect_sorted_rows(watching.watch_actuals(spark, *paths)["scores"])

    assert publish_and_score(1, 5.0) == [("entry", "QBA", 1, 1, 0.0)]
    assert publish_and_score(2, None) == []
