"""The command line: ``python -m tillroll JOB --data-dir DIR --output-dir DIR``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import tillroll
import tillroll.jobs
from tillroll.models.specs import ForecastSpec
from tillroll.sources.sinks import write_table

# Job-specific parameters and their argparse settings.
_OPTIONS = {
    "models_dir": {
        "help": "score with the models that an earlier run saved here, instead of training"
    },
    "database": {"help": "also register the tables in this database of the catalog"},
    "clear_null_tokens": {
        "action": "store_true",
        "help": 'count texts such as "N/A" and "None" as missing',
    },
    "today": {
        "type": date.fromisoformat,
        "help": "leave the quarter of this date for a later run",
    },
    "offer_start": {"type": date.fromisoformat, "help": "first day of the offer"},
    "offer_category": {"help": "menu category that the offer promoted"},
    "offer_stores": {
        "type": int,
        "nargs": "+",
        "help": "ids of the stores that ran the offer",
    },
    "offer_days": {"type": int, "help": "length of the offer in days"},
    "run_dir": {
        "help": "output folder of an earlier run, whose results are used instead of training"
    },
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``tillroll.jobs`` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(tillroll.jobs.__path__, "tillroll.jobs."):
        if not module_info.ispkg:
            for name, job_fn in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if job_fn.__module__ == module_info.name and not name.startswith("_"):
                    jobs[name] = job_fn
    return jobs


def run_job(
    spark: SparkSession, job: str, data_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job by name. If it does not write its own output, save the result as a table named after the job."""
    job_fn = available_jobs()[job]
    if "output_dir" in inspect.signature(job_fn).parameters:
        return job_fn(spark, data_dir, output_dir, **options)
    return write_table(job_fn(spark, data_dir, **options), output_dir, job)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    rows_to_show, num_trees, one_hot = (
        options.pop(name, None) for name in ("show", "trees", "one_hot")
    )

    def apply_overrides(spec: ForecastSpec) -> ForecastSpec:
        spec = spec.with_trees(num_trees) if num_trees else spec
        return spec.with_indicators() if one_hot else spec

    for name, specs in _get_model_params(available_jobs()[options["job"]]).items():
        options[name] = (
            apply_overrides(specs)
            if isinstance(specs, ForecastSpec)
            else [*map(apply_overrides, specs)]
        )
    builder = SparkSession.builder.appName(f"tillroll {options['job']}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    run_job(spark, **options).show(rows_to_show, truncate=40)


def _get_model_params(
    job: Callable[..., DataFrame],
) -> dict[str, ForecastSpec | Sequence[ForecastSpec]]:
    """Return a job's forecast spec parameters, mapped to their default values."""
    parameters = inspect.signature(job).parameters.items()
    return {
        name: parameter.default
        for name, parameter in parameters
        if name.endswith(("spec", "specs"))
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=tillroll.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(available_jobs().items()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with the tables, as Parquet or CSV",
        )
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="folder for everything that the job writes",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in _OPTIONS:
                base_kwargs = {
                    "required": parameter.default is parameter.empty,
                    "default": argparse.SUPPRESS,
                }
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **base_kwargs, **_OPTIONS[option]
                )
        if _get_model_params(job):
            subparser.add_argument(
                "--trees", type=int, help="trees per model, for a quick trial"
            )
            subparser.add_argument(
                "--one-hot",
                action="store_true",
                help="an indicator per value of a category",
            )
    return parser
