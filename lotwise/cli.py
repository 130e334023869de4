"""Command-line interface for running jobs."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from lotwise.catalog import JOBS, RESULT_TABLES
from lotwise.session import build_session
from lotwise.sources.database import Database
from lotwise.sources.store import OutputFolder

_CONVERTERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    date: date.fromisoformat,
    Database: Database.from_file,
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "lotwise"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output_dir"):
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_get_option_kwargs(parameter),
                )
        subparser.add_argument(
            "--output-dir", help="folder in which the job's tables are kept"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "lotwise",
) -> None:
    """Run a job and print its first rows. Save the result under the job's name unless the job persists it itself."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    name, job = options["job"], jobs[options["job"]]
    spark = build_session(f"lotwise {name}")
    parameters = inspect.signature(job).parameters
    result = job(
        spark, **{key: value for key, value in options.items() if key in parameters}
    )
    if options["output_dir"]:
        outputs = OutputFolder(spark, options["output_dir"])
        if job not in RESULT_TABLES:
            result = outputs.save(name, result)
        print(f"The result is in {outputs.table(RESULT_TABLES.get(job, name)).path}")
    if options["show"]:
        result.show(options["show"])


def _get_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive `add_argument` keyword arguments from a parameter's type annotation and default."""
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if get_origin(param_type) is Sequence:
        (param_type,), kwargs["nargs"] = get_args(param_type), "+"
    if kwargs.get("default"):
        kwargs["help"] = "default: %(default)s"
    return {**kwargs, "type": _CONVERTERS.get(param_type, str)}
