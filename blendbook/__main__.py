"""Command line: `python -m blendbook JOB DATA_DIR [--output-dir DIR] [options of the job]`."""

import argparse
import importlib
import inspect
import pkgutil
import tomllib
import types
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from blendbook import plans, streaming
from blendbook.operators.quality import Rules
from blendbook.session import build_session

# argparse settings by parameter type. Parameters of other types, such as models, can only be set from Python.
OPTION_TYPES = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "*"},
    Rules: {
        "type": lambda path: tomllib.loads(Path(path).read_text()),
        "metavar": "TOML_FILE",
    },
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required arguments are `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if is_job and all(
                    option.default is not option.empty
                    for option in _get_job_options(job)
                ):
                    jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blendbook", description="Run one job and show the start of its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for option in _get_job_options(job):
            option_type = option.annotation
            if isinstance(option_type, types.UnionType):
                option_type = option_type.__args__[0]
            if option_type in OPTION_TYPES:
                flag = "--" + option.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=option.default, **OPTION_TYPES[option_type]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    options.pop("job")(build_session(), **options).show(truncate=40)


if __name__ == "__main__":
    main()
