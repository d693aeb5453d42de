"""Command-line interface: `python -m tradepanel JOB --option ...`.

Each job's options are derived from its function signature, with dataclass parameters flattened
into one option per field. Options that rarely change can be stored in a file and passed as `@FILE`.
"""

import argparse
import dataclasses
import inspect
import logging
import shlex
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import SparkSession

from tradepanel.plans import (
    enrichment,
    forecasting,
    preparation,
    submitting,
    upkeep,
    watching,
)
from tradepanel.plans.output import Reports
from tradepanel.session import build_session

JOBS = [
    preparation.load_customs_files,
    preparation.prepare_customs,
    preparation.rank_partners,
    preparation.audit_drop_folder,
    preparation.quarantine_extract_lines,
    preparation.merge_monthly_extracts,
    preparation.repair_combined_extracts,
    preparation.normalize_extracts,
    enrichment.tabulate_market,
    enrichment.tabulate_macro,
    enrichment.enrich_market,
    enrichment.enrich_macro,
    enrichment.enrich_drop_folder,
    enrichment.prepare_all,
    enrichment.build_panel,
    forecasting.forecast,
    forecasting.evaluate,
    forecasting.fit_model,
    forecasting.apply_model,
    submitting.submit_baseline,
    submitting.submit_forecasts,
    submitting.raw_to_submission,
    submitting.deliver_submission,
    submitting.validate_submission,
    submitting.check_coverage,
    submitting.replay_deadlines,
    submitting.score_submission,
    upkeep.merge_extract_delivery,
    upkeep.refresh_prepared_trade,
    watching.watch_customs,
    watching.watch_and_enrich_lines,
    watching.watch_deliveries,
    watching.watch_drop_folder,
    watching.watch_extract_rows,
    watching.watch_prices,
    watching.watch_panel,
    watching.watch_actuals,
]


class _AddToMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes values like NAME=VALUE")
        existing = getattr(namespace, self.dest) or {}
        setattr(
            namespace,
            self.dest,
            existing | dict(value.split("=", 1) for value in values),
        )


_MAPPING_OPTION = {"nargs": "+", "metavar": "NAME=VALUE", "action": _AddToMapping}
_REQUIRED = inspect.Parameter.empty


@dataclasses.dataclass(frozen=True)
class Command:
    """A parsed command: the job, its arguments and the requested Spark settings."""

    job: Callable[..., Reports]
    arguments: Mapping[str, Any]
    spark_settings: Mapping[str, str]

    def run(self, spark: SparkSession) -> Reports:
        """Run the job in the given Spark session."""
        return self.job(spark, **self.arguments)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its reports."""
    command = parse_command(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    for name, report_df in command.run(
        build_session(settings=command.spark_settings)
    ).items():
        print(name)
        report_df.show(truncate=False)


def parse_command(argv: Sequence[str] | None) -> Command:
    """Parse command-line arguments into a `Command`."""
    parser = argparse.ArgumentParser(
        "tradepanel",
        description="Prepare and forecast trade data.",
        fromfile_prefix_chars="@",
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job, _REQUIRED, "")
        subparser.add_argument(
            "--conf", default={}, help="Spark settings", **_MAPPING_OPTION
        )
    options = vars(parser.parse_args(argv))
    try:
        return Command(
            options["job"],
            _build_arguments(options["job"], options, ""),
            options["conf"],
        )
    except ValueError as error:
        parser.error(str(error))


def _iter_parameters(
    target: Callable, prefix: str
) -> Iterator[tuple[inspect.Parameter, str]]:
    """Yield each parameter except `spark`, with the option prefix to use if it is a dataclass."""
    for parameter in inspect.signature(target).parameters.values():
        if parameter.name != "spark":
            is_nested = dataclasses.is_dataclass(target)
            yield parameter, f"{prefix}{parameter.name}_" if is_nested else prefix


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any, prefix: str
) -> None:
    for parameter, nested_prefix in _iter_parameters(target, prefix):
        default = (
            parameter.default
            if defaults is _REQUIRED
            else getattr(defaults, parameter.name)
        )
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation, default, nested_prefix)
            continue
        parser.add_argument(
            f"--{prefix}{parameter.name}".replace("_", "-"),
            required=default is _REQUIRED,
            default=default,
            help=None if default in (_REQUIRED, None) else f"default: {default}",
            **_get_argparse_kwargs(parameter.annotation),
        )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (UnionType, typing.Union):
        return _get_argparse_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Mapping:
        return _MAPPING_OPTION
    if origin in (Sequence, tuple):
        return {"nargs": "*", "type": type_args[0]}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _build_arguments(
    target: Callable, options: Mapping[str, Any], prefix: str
) -> dict[str, Any]:
    arguments = {}
    for parameter, nested_prefix in _iter_parameters(target, prefix):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            arguments[parameter.name] = param_type(
                **_build_arguments(param_type, options, nested_prefix)
            )
        else:
            value = options[prefix + parameter.name]
            arguments[parameter.name] = (
                tuple(value) if isinstance(value, list) else value
            )
    return arguments
