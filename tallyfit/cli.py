"""Command-line interface: ``python -m tallyfit JOB --data-dir DIR [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from tallyfit import plans, streaming
from tallyfit.operators.linkage import LINKAGES, METRICS
from tallyfit.session import build_session
from tallyfit.sources.outputs import publish

Jobs = dict[str, Callable]

_CLI_OPTIONS = {
    "data_dir": {"help": "the folder that holds the input tables"},
    "model_dir": {
        "help": "where the model is kept; a scoring job without it trains one first"
    },
    "output_dir": {
        "help": "where the job writes its files (default: under spark.checkpoint.dir)"
    },
    "predictions_dir": {"help": "the output folder of the scoring job"},
    "files_per_batch": {"type": int, "help": "the most input files in one micro-batch"},
    "interval": {"help": "keep running at this interval, such as '1 minute'"},
    "linkage": {"choices": LINKAGES},
    "metric": {"choices": METRICS},
    "clusters": {"type": int, "help": "how many clusters remain at the cut"},
    "max_height": {
        "type": float,
        "help": "the greatest distance at which clusters still merge",
    },
    "leaves": {
        "type": int,
        "help": "approximate: merge this many groups of close rows",
    },
    "shortlist": {
        "type": int,
        "help": "search among only so many of the strongest levels",
    },
    "keep": {"type": int, "help": "how many features the elimination leaves"},
    "share": {
        "type": float,
        "help": "the share of features that a refit drops; 0 drops one",
    },
    "components": {"type": int, "help": "how many principal components to keep"},
    "recall": {
        "type": float,
        "help": "the share of true neighbours to find; 1 searches exactly",
    },
    "lifts": {"type": int, "nargs": "+", "help": "planned lifts in percentage points"},
    "ratios": {"type": int, "nargs": "+", "help": "sizes of arm B in percent of arm A"},
    "level": {"type": float, "help": "the significance level of the test"},
    "power": {"type": float, "help": "the wanted chance of detecting the effect"},
    "vendors": {"type": int, "nargs": "+", "help": "keep only these vendors"},
}


def get_all_jobs() -> Jobs:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to :func:`get_all_jobs`."""
    parser = argparse.ArgumentParser(prog="tallyfit", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_fn in (jobs or get_all_jobs()).items():
        docstring = inspect.getdoc(job_fn)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(function=job_fn)
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_CLI_OPTIONS.get(parameter.name, {"type": type(parameter.default)}),
            )
        subparser.add_argument(
            "--result-dir", help="write the returned rows here as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_fn = options.pop("function")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    spark = build_session()
    result_df = job_fn(spark, **options)
    if result_dir:
        with publish(spark, result_dir) as run:
            result_df = run.write_table("result", result_df)
    result_df.show()
