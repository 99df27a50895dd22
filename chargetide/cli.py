"""Command-line interface: ``python -m chargetide JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from chargetide import plans, streaming
from chargetide.session import is_local, session_builder
from chargetide.settings import PARAMETERS, Settings
from chargetide.sources.inputs import InputDir, Locations
from chargetide.sources.storage import Folder, MissingInputError
from chargetide.streaming.runner import Pace

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def _parameters(text: str) -> dict[str, float]:
    return dict(zip(PARAMETERS, map(float, text.split(",")), strict=True))


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name not in {field.name for field in fields(Settings)}:
        raise argparse.ArgumentTypeError(f"there is no setting '{name}'")
    return name, json.loads(value)


def _named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the command-line options that match the parameters in the job's signature."""
    job_params = inspect.signature(job).parameters
    add = subparser.add_argument
    if "input_dir" in job_params:
        add(
            "--input",
            dest="input_dir",
            required=True,
            metavar="FOLDER",
            help="folder of the input tables",
        )
        if job_params["input_dir"].annotation == InputDir:
            add(
                "--path",
                type=_named_path,
                action="append",
                metavar="INPUT=PATH",
                help="an input that lies elsewhere",
            )
    if "export_path" in job_params:
        add(
            "--export",
            dest="export_path",
            required=True,
            metavar="PATH",
            help="a JSON document, or a folder of them",
        )
    add(
        "--output",
        dest="output_dir",
        required=True,
        metavar="FOLDER",
        help="folder of stored tables and results",
    )
    if "settings" in job_params:
        add(
            "--set",
            dest="settings",
            type=_setting,
            action="append",
            metavar="NAME=VALUE",
            help="change a setting",
        )
    if "parameters" in job_params:
        add(
            "--parameters",
            type=_parameters,
            metavar="EPSILON,ALPHA,BETA",
            help="instead of the run's final ones",
        )
    if "from_files" in job_params:
        add(
            "--from-files",
            action="store_true",
            help="build the base from session and matrix files",
        )
    if "advised" in job_params:
        add(
            "--advised",
            action="store_true",
            help="follow the logged advice where it is usable",
        )
    if "on_day" in job_params:
        add(
            "--on-day",
            type=date.fromisoformat,
            metavar="YYYY-MM-DD",
            help="only the tariffs in force on this day",
        )
    if "table" in job_params:
        add(
            "--table",
            required=True,
            metavar="NAME",
            help="a table in the output folder, such as base",
        )
    if "version" in job_params:
        add(
            "--version",
            metavar="TIME",
            help="one of the table's folders under .replaced; default: the last",
        )
    if "model_dir" in job_params:
        add(
            "--model",
            dest="model_dir",
            metavar="FOLDER",
            help="output folder of train_demand_model",
        )
    if "pace" in job_params:
        add(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="default: all that have arrived",
        )
        add(
            "--poll-seconds",
            type=int,
            metavar="N",
            help="keep running, and look for new files this often",
        )
    if "steps_per_batch" in job_params:
        add(
            "--steps-per-batch",
            type=int,
            metavar="N",
            help="pricing steps of each network in one batch",
        )
    if "adviser" in job_params:
        add(
            "--adviser",
            type=pkgutil.resolve_name,
            required=True,
            metavar="MODULE:FUNCTION",
            help="whom to ask",
        )


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name: the public functions it defines whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs for charging networks, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(pkgutil.resolve_name(module_info.name))
    return jobs


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chargetide", description="Run one job and store its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run one job, write its result as Parquet under ``results/JOB``, and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chargetide").setLevel(logging.INFO)
    parser = _build_parser(offered or get_jobs())
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output_dir = arguments["output_dir"]
    if "output_dir" not in inspect.signature(job).parameters:
        del arguments["output_dir"]
    if trigger_args := {
        field.name: arguments.pop(field.name)
        for field in fields(Pace)
        if field.name in arguments
    }:
        arguments["pace"] = Pace(**trigger_args)
    try:
        if "settings" in arguments:
            arguments["settings"] = Settings(**dict(arguments["settings"]))
        if "path" in arguments:
            arguments["input_dir"] = Locations(
                arguments["input_dir"], dict(arguments.pop("path"))
            )
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    spark = session_builder(f"chargetide {job.__name__}").getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    try:
        result_df = Folder(spark, output_dir).write_parquet(
            job(spark, **arguments), f"results/{job.__name__}"
        )
    except MissingInputError as error:
        log.error("%s", error)
        return 1
    result_df.show(10, truncate=False)
    return 0
