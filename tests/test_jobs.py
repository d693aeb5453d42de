"""Test the batch jobs end to end through the CLI, from input files to output files."""

import json
import re
import shlex

import pytest

from tests.awkward_data import build_extract_files
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_duckdb_views,
    read_csv_files,
    collect_sorted_rows,
    write_files,
)
from tradepanel import cli
from tradepanel.columns import MissingColumnsError
from tradepanel.queries import (
    baselines_sql,
    enrichment_sql,
    reporting_sql,
    submitting_sql,
)
from tradepanel.sources.csv_tables import UnreadableFileError

FORECAST_ARGS = "--first-month 202101 --last-month 202509 --target-month 202510"
EVALUATION_ARGS = "--first-month 202101 --last-month 202508 --target-month 202509"


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.parse_command(
        shlex.split(f"{command} --output {tmp_path}/out")
    ).run(spark)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def drop_folder(tmp_path):
    write_files(tmp_path / "drop", build_extract_files())
    return tmp_path / "drop"


def options(data_dir, **tables):
    return " ".join(
        f"--{name.replace('_', '-')} {data_dir}/{table}.parquet"
        for name, table in tables.items()
    )


def macro_options(data_dir):
    return options(data_dir, indicators="indicators_long", reer="reer_wide")


def price_options(data_dir):
    return options(data_dir, observations="commodity_obs", catalog="commodity_catalog")


def feed_options(data_dir):
    return options(
        data_dir, lines="customs_lines", names="hs4_names", extract_rows="extract_rows"
    )


def test_customs_lines_are_loaded_or_quarantined(run, spark, out, tmp_path):
    header = "month_id,trade_flow_name,country_id,country_name,product_id,trade_value\n"
    lines = '202301,Exports,xav,"Av,0101,1\n202301,Exports,xav,Avia,010121,5\n,,,,,\n'
    write_files(
        tmp_path / "in", {"QBA_2023.csv": header + lines, "notes.txt": "sent twice"}
    )
    load_command = f"load-customs-files --lines {tmp_path}/in"
    reports = run(load_command)
    assert collect_sorted_rows(reports["loaded_files"], "n_loaded", "n_rejected") == [
        (2, 1)
    ]
    assert reports["unreadable_files"].first().path.endswith("/notes.txt")
    (rejected,) = spark.read.parquet(f"{out}/rejected_lines").collect()
    assert (
        rejected.file_name.endswith("/QBA_2023.csv")
        and rejected.reason == "unpaired quote"
    )
    run(f"prepare-customs --lines {out}/customs_lines --min-products 0")
    assert [row["trade_value"] for row in read_csv_files(out / "prepared")] == ["5.0"]

    with pytest.raises(UnreadableFileError, match="QBA_2023.csv"):
        run(f"{load_command} --strict")
    write_files(
        tmp_path / "in", {"QBB_2023.csv": header.replace("trade_value", "value")}
    )
    with pytest.raises(MissingColumnsError, match="QBB_2023.csv: trade_value"):
        run(load_command)


def test_every_extract_line_is_enriched_or_quarantined(
    run, spark, out, drop_folder, awkward_dir
):
    quarantine_counts = run(f"quarantine-extract-lines --drop-folder {drop_folder}")[
        "lost_by_file"
    ].collect()
    audit = run(f"audit-drop-folder --drop-folder {drop_folder}")[
        "file_audit"
    ].collect()
    n_enriched = len(
        create_duckdb_views(awkward_dir).sql(enrichment_sql.ENRICHED_EXTRACT_FILES)
    )
    n_quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert (
        sum(row.n_lines for row in quarantine_counts)
        == n_quarantined
        == sum(f.data_lines for f in audit) - n_enriched
    )
    assert len({row.reason for row in quarantine_counts}) == 5


def test_market_and_macro_tables_are_written_in_wide_format(run, out, awkward_dir):
    date_range_args = "--start 2023-12-01 --end 2023-12-31"
    reports = run(f"tabulate-market {price_options(awkward_dir)} {date_range_args}")
    assert [row["month_id_join"] for row in read_csv_files(out / "prices")] == [
        "202401"
    ]
    assert reports["series_without_prices"].count() == 13
    run(f"tabulate-macro {macro_options(awkward_dir)} --keep-others")
    assert "gdp deflator" in read_csv_files(out / "indicators")[0]
    assert list(read_csv_files(out / "reer")[0]) == ["country_id", "month_id", "reer"]


def test_top_partners_are_written_in_rank_order(run, out, small_dir):
    run(f"rank-partners {options(small_dir, lines='customs_lines')}")
    ranked_sql = (
        f"FROM ({reporting_sql.TOP_PARTNERS_OVERALL}) ORDER BY reporter, partner_rank"
    )
    expected = [
        row[1] for row in create_duckdb_views(small_dir).sql(ranked_sql).fetchall()
    ]
    assert [
        row["country_id"] for row in read_csv_files(out / "top_partners")
    ] == expected


def test_rejects_overlapping_input_and_output_paths(run, out):
    write_files(out / "merged", build_extract_files())
    with pytest.raises(ValueError, match="kept apart"):
        run(f"merge-monthly-extracts --drop-folder {out}/merged")
    assert len(list((out / "merged").iterdir())) == len(build_extract_files())


def test_rerun_overwrites_only_reloaded_extract_partitions(run, out, drop_folder):
    run(f"merge-monthly-extracts --drop-folder {drop_folder}")
    original_files = list_data_files(out / "merged/table=QBA_2021_import")
    write_files(drop_folder, {"QBA_X_2022_HS4.csv": "qty,cmdCode\n1,0303\n"})
    run(f"merge-monthly-extracts --drop-folder {drop_folder} --years 2022")
    reloaded_rows = read_csv_files(out / "merged/table=QBA_2022_export")
    assert [row["cmdCode"] for row in reloaded_rows] == ["0303"]
    assert (
        original_files
        and list_data_files(out / "merged/table=QBA_2021_import") == original_files
    )


def test_macro_enrichment_applies_to_selected_readable_tables(
    run, out, tmp_path, awkward_dir
):
    csv_text = (
        "month_id,trade_flow_name,country_id,country_name,product_id_hs4,trade_value\n"
    )
    csv_text += "202301,Exports,xav,Avia,0101,5\n"
    files = {
        "QBA_final.csv": csv_text,
        "QBB_draft.csv": csv_text,
        "QBC_final.csv": "<html>\n",
    }
    write_files(tmp_path / "trade", files)
    indicator_args = options(awkward_dir, indicators="indicators_long")
    reports = run(
        f"enrich-macro --trade {tmp_path}/trade --tables *_final {indicator_args}"
    )
    (unreadable,) = reports["unreadable_tables"].collect()
    assert unreadable.path.endswith("/QBC_final.csv")
    assert collect_sorted_rows(reports["with_macro_coverage"]) == [
        ("QBA_2023_exports", 1, 1, 0, 0, 0)
    ]
    assert "reer" not in read_csv_files(out / "with_macro")[0]


def test_builds_panel_from_tables_with_different_schemas(run, out, tmp_path):
    key_columns = "month_id,trade_flow_name,country_id,country_name,product_id_hs4"
    files = {
        "QBA_2024.csv": f"{key_columns},trade_value\n"
        "202412,Exports,xav,Avia,0101,5\n202412,Exports,xbb,B,0101,4\n",
        "QBA_2025.csv": f"reer,trade_value,{key_columns}\n"
        "99,6,202501,X,XAV,Avia,101\n99,7,202501,X,XAV,Avia,101\n",
    }
    write_files(tmp_path / "trade", files)
    reports = run(
        f"build-panel --trade {tmp_path}/trade --forecast-month 202502 --partner-count 1"
        " --flow-labels QBA_2025=Export"
    )
    assert sorted(",".join(row.values()) for row in read_csv_files(out / "panel")) == [
        "QBA,0101,XAV,Export,202412,5.0,",
        "QBA,0101,XAV,Export,202501,6.0,99.0",
        "QBA,0101,XAV,Export,202501,7.0,99.0",
        "QBA,0101,XAV,Export,202502,,",
    ]
    assert collect_sorted_rows(reports["repeated_panel_keys"], "month_id") == [
        (202501,)
    ]
    assert collect_sorted_rows(reports["panel_months"], "month_id") == [
        (202412,),
        (202501,),
        (202502,),
    ]


def test_forecasts_are_sorted_and_reproducible_from_saved_model(
    run, out, small_dir, tmp_path
):
    rename_sql = "SELECT * RENAME (trade_value AS dollars) FROM trade_panel"
    create_duckdb_views(small_dir).sql(f"COPY ({rename_sql}) TO '{tmp_path}/panel.csv'")
    panel_args = f"--panel {tmp_path}/panel.csv {FORECAST_ARGS}"
    model_args = "--columns-value dollars --exogenous-count 2"
    reports = run(f"forecast {panel_args} {model_args}")
    direct_forecasts = read_csv_files(out / "forecasts")
    keys = [list(row.values())[:4] for row in direct_forecasts]
    assert keys == sorted(keys)
    assert collect_sorted_rows(reports["exogenous_pairs"], "pair_rank") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]

    run(f"fit-model {panel_args} {model_args}")
    run(f"apply-model {panel_args} --saved-model {out}/model")
    saved_model_predictions = [
        float(row["y_pred"]) for row in read_csv_files(out / "forecasts")
    ]
    assert saved_model_predictions == pytest.approx(
        [float(row["y_pred"]) for row in direct_forecasts]
    )
    validation_df = run(f"submit-forecasts --forecasts {out}/forecasts")["validation"]
    assert collect_sorted_rows(validation_df, "n_rows", "is_valid") == [
        (len(direct_forecasts), True)
    ]


def test_evaluation_reports_smape_and_writes_top_predictions(run, out, small_dir):
    scores_df = run(
        f"evaluate {options(small_dir, panel='trade_panel')} {EVALUATION_ARGS}"
    )["smape"]
    expected = (
        create_duckdb_views(small_dir).sql(baselines_sql.BASELINE_SMAPE).fetchall()
    )
    columns = ["reporter", "scope", "n_series", "smape_baseline"]
    assert_same_rows(
        collect_sorted_rows(scores_df, *columns),
        [(*row[:3], row[4]) for row in expected],
    )
    n_top = sum(row[2] for row in expected if row[1] == "top20")
    assert len(read_csv_files(out / "top_predictions")) == n_top


def test_baseline_submission_has_quoted_fields_and_expected_decimal_values(
    run, out, awkward_dir
):
    reports = run(
        f"submit-baseline {options(awkward_dir, panel='trade_panel')} {FORECAST_ARGS}"
    )
    header, *lines = list_data_files(out / "submission")[0].read_text().splitlines()
    assert header == '"Country1","Country2","ProductCode","TradeFlow","Value"'
    assert all(re.fullmatch(r'("\w+",){4}"\d+\.\d\d"', line) for line in lines)
    expected = sorted(
        create_duckdb_views(awkward_dir)
        .sql(submitting_sql.BASELINE_SUBMISSION)
        .fetchall()
    )
    actual = [float(row["Value"]) for row in read_csv_files(out / "submission")]
    assert actual == pytest.approx([row[-1] for row in expected], abs=0.0051)
    assert reports["series_left_out"].count() == 4


def test_replays_deadlines_for_target_months(run, small_dir):
    feed_args = options(small_dir, lines="customs_lines", extract_rows="extract_rows")
    reports = run(
        f"replay-deadlines {feed_args} --first-month 202101 --target-months 202411 202503"
    )
    expected_sql = (
        f"FROM ({submitting_sql.REPLAYED_DEADLINES}) WHERE month_id IN (202411, 202503)"
    )
    assert_same_rows(
        collect_sorted_rows(reports["replay"]),
        create_duckdb_views(small_dir).sql(expected_sql).fetchall(),
    )


def test_raw_to_submission_recovers_from_partial_output(run, out, small_dir):
    write_files(out / "submission", {"part-9.csv": '"Country1","Coun'})
    source_args = f"{feed_options(small_dir)} {macro_options(small_dir)} {price_options(small_dir)}"
    reports = run(
        f"raw-to-submission {source_args} {FORECAST_ARGS} --ranked-from 202401 --ranked-to 202412"
    )
    connection = create_duckdb_views(small_dir)
    assert len(read_csv_files(out / "prepared")) == len(
        connection.sql(enrichment_sql.TRADE_WITH_MACRO)
    )
    assert len(read_csv_files(out / "panel")) == len(
        connection.sql(enrichment_sql.MODELLING_PANEL)
    )
    scope = {
        row[:3] for row in connection.sql(reporting_sql.SUBMISSION_SCOPE).fetchall()
    }
    forecasts = {
        (
            row["reporter"],
            row["country_id"],
            row["product_id_hs4"],
            row["trade_flow_name"],
        ): row
        for row in read_csv_files(out / "forecasts")
        if (row["reporter"], row["trade_flow_name"], row["country_id"]) in scope
        and row["product_id_hs4"].isdigit()
    }
    submission_rows = read_csv_files(out / "submission")
    actual = {tuple(row.values())[:4]: float(row["Value"]) for row in submission_rows}
    expected = {key: float(row["y_pred"]) for key, row in forecasts.items()}
    assert actual == pytest.approx(expected, abs=0.0051)
    assert collect_sorted_rows(reports["validation"], "n_rows", "is_valid") == [
        (len(expected), True)
    ]
