"""Test that loading CSV files does not sort or shuffle their lines."""

from tests.support import get_physical_plan, collect_sorted_rows, write_files
from tradepanel.sources import csv_tables, files


def test_csv_load_avoids_sort_and_shuffle(spark, tmp_path, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The malformed line is synthetic test data.
    write_files(
        tmp_path, {"a.csv": 'code,name\n01,x\n02,"cut\n', "b.csv": "name,code\ny,03\n"}
    )
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_plan_and_collect)
    paths = files.list_files(spark, str(tmp_path))
    loaded_df = csv_tables.read_csv_tables(
        spark, paths, ["code"], {}, reject_lines=True
    ).rows
    assert "Exchange hashpartitioning" not in get_physical_plan(loaded_df)
    assert not any("Sort" in plan for plan in plans)
    assert set(
        collect_sorted_rows(loaded_df, "code", "name", csv_tables.REJECTED_LINE)
    ) == {
        ("01", "x", None),
        ("03", "y", None),
        (None, None, '02,"cut'),
    }
