"""Test command-line argument parsing."""

import pytest

from tradepanel import cli

FORECAST_COMMAND = (
    "forecast --panel in --output out --first-month 202101 --last-month 202109"
)


def test_reads_options_from_file(tmp_path):
    (tmp_path / "options").write_text("# This month's run\n--target-month 202110\n")
    command = cli.parse_command([*FORECAST_COMMAND.split(), f"@{tmp_path}/options"])
    assert command.arguments["window"].target_month == 202110


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("", "required: --target-month"),
        ("--target-month 202109", "before the target"),
        ("--target-month 202110 --blend-weight 2", "between 0 and 1"),
        ("--target-month 202110 --conf a", "NAME=VALUE"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(capsys, options, message):
    with pytest.raises(SystemExit):
        cli.parse_command(f"{FORECAST_COMMAND} {options}".split())
    assert message in capsys.readouterr().err.splitlines()[-1]
