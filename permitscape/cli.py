"""Command-line interface: run stages, refresh the panel, train, score, or run a job by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from permitscape import jobs
from permitscape.jobs.deliveries import refresh_panel
from permitscape.jobs.prepare import load_prepare_settings
from permitscape.jobs.scoring import score_with_model, train_model
from permitscape.jobs.stages import DEFAULT_STAGES, STAGES, run_stages
from permitscape.plans.panel import summarize_panel
from permitscape.runtime.session import build_session
from permitscape.settings import Settings
from permitscape.sources.layers import Layers
from permitscape.sources.raw import SINGLE_LINE_CSV_KEY
from permitscape.sources.tables import write_csv


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take ``spark, source`` and return a DataFrame."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "source"]
            if (
                has_job_params
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("permitscape").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    if options.single_line_csv:
        spark.conf.set(SINGLE_LINE_CSV_KEY, options.single_line_csv)
    options.action(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    layers = Layers.at(spark, options.output)
    settings = _apply_cli_overrides(Settings(), options)
    run_stages(
        options.source, layers, options.stage or DEFAULT_STAGES, settings, options.fresh
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _apply_cli_overrides(
        load_prepare_settings(Layers.at(spark, options.output)), options
    )
    panel = refresh_panel(
        spark, options.source, options.output, settings, options.deliveries
    )
    summarize_panel(panel).show(truncate=False)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    train_model(spark, options.panel, options.model).show(100, truncate=False)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    score_with_model(spark, options.model, options.panel, options.output).show(
        truncate=False
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    parameters = inspect.signature(job).parameters
    if options.output and "output" not in parameters:
        raise SystemExit(
            f"{options.name} saves no layer or report; use --csv to keep its result"
        )
    job_kwargs = {"output": options.output} if options.output else {}
    if "settings" in parameters:
        default_settings = parameters["settings"].default or load_prepare_settings(
            Layers.at(spark, options.output)
        )
        job_kwargs["settings"] = _apply_cli_overrides(default_settings, options)
    if unsupported := _get_cli_overrides(options).keys() - _setting_names(
        job_kwargs.get("settings")
    ):
        raise SystemExit(
            f"{options.name} has no setting {', '.join(sorted(unsupported))}"
        )
    result_df = job(spark, options.source, **job_kwargs)
    if options.csv:
        result_df = write_csv(result_df, f"{options.csv}/{options.name}")
    result_df.show(options.rows, truncate=False)


def _setting_names(settings) -> set[str]:
    if isinstance(settings, Settings):
        return set().union(*map(_setting_names, vars(settings).values()))
    return {field.name for field in fields(settings)} if settings else set()


def _get_cli_overrides(options: argparse.Namespace) -> dict:
    values = {name: getattr(options, name) for name in _setting_names(Settings())}
    return {name: value for name, value in values.items() if value is not None}


def _apply_cli_overrides(settings, options: argparse.Namespace):
    """Return a copy of ``settings`` with command-line overrides applied."""
    if isinstance(settings, Settings):
        return Settings(
            *[_apply_cli_overrides(group, options) for group in vars(settings).values()]
        )
    overrides = _get_cli_overrides(options)
    return replace(
        settings,
        **{name: overrides[name] for name in overrides if hasattr(settings, name)},
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--single-line-csv",
        metavar="TABLE,TABLE",
        help="raw tables without line breaks in their values, whose CSV files can be split",
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument("--source", required=True, help="folder of raw tables")
    group = common_parser.add_argument_group("settings (see permitscape.settings)")
    group.add_argument("--filed-since", type=date.fromisoformat, metavar="DATE")
    for name in ("permit-types", "leaking-features"):
        group.add_argument(
            f"--{name}", type=lambda text: tuple(text.split(",")), metavar="A,B"
        )
    for name in ("permit-limit", "lot-limit", "station-limit", "sale-limit"):
        group.add_argument(f"--{name}", type=int, metavar="N")
    for name in ("as-of-year", "built-after"):
        group.add_argument(f"--{name}", type=int, metavar="YEAR")
    group.add_argument("--radius-m", type=float, metavar="METRES")
    group.add_argument("--strict", action="store_true", default=None)
    group.add_argument("--test-share", type=float, metavar="SHARE")
    for name in ("clusters", "seed", "folds", "forest-trees", "boosted-trees"):
        group.add_argument(f"--{name}", type=int, metavar="N")

    parser = argparse.ArgumentParser(prog="permitscape", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run the stages, resuming if stopped"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for the layers and reports"
    )
    run_parser.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this; repeatable"
    )
    run_parser.add_argument(
        "--fresh", action="store_true", help="redo stages that have finished"
    )
    run_parser.set_defaults(action=_run)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common_parser], help="apply later deliveries"
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder of the layers to update"
    )
    refresh_parser.add_argument(
        "--deliveries", help="folder of deliveries, if not the source"
    )
    refresh_parser.set_defaults(action=_refresh)

    model_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    model_parser.add_argument(
        "--panel", required=True, help="layers, or a panel as Parquet or CSV"
    )
    model_parser.add_argument(
        "--model", required=True, help="folder of the saved model"
    )
    train_parser = subparsers.add_parser(
        "train", parents=[model_parser], help="fit a model on a panel and save it"
    )
    train_parser.set_defaults(action=_train)
    score_parser = subparsers.add_parser(
        "score", parents=[model_parser], help="score a panel with a saved model"
    )
    score_parser.add_argument(
        "--output", required=True, help="folder for the table of scores"
    )
    score_parser.set_defaults(action=_score)

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job and show its result"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--output", help="folder for the tables and reports that the job saves"
    )
    job_parser.add_argument(
        "--csv", metavar="FOLDER", help="also write the result to FOLDER/NAME as CSV"
    )
    job_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    job_parser.set_defaults(action=_job)
    return parser
