"""Command-line interface: ``python -m routebasket JOB --input FOLDER --run-date DATE``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from routebasket.plans import (
    daily,
    data_reports,
    features,
    following,
    history_reports,
    ingestion,
    modelling,
    preparation,
    publishing,
    recovery,
    rules,
    run_reports,
    visits,
)
from routebasket.session import build_session
from routebasket.settings import Model, Rules, Scope, Settings, WeightOverride
from routebasket.sources.inputs import InputError, Inputs
from routebasket.sources.layouts import Naming

DAILY_MODULES = (daily, preparation, modelling, rules, publishing, recovery)
OTHER_MODULES = (
    ingestion,
    visits,
    features,
    run_reports,
    history_reports,
    data_reports,
    following,
)

# Job-specific options, keyed by the name of the job's keyword argument.
JOB_OPTIONS = {
    "output": {"help": "folder for the job's files"},
    "landing": {
        "help": "folder of delivered files, in place of the landing_files table"
    },
    "files_only": {
        "action": "store_true",
        "help": "use the delivered files alone, without the tables' rows",
    },
    "strict": {
        "action": "store_true",
        "help": "stop unless all landed files pass the audit",
    },
    "resume": {"action": "store_true", "help": "skip the stages that have finished"},
    "first_date": {"type": date.fromisoformat, "help": "first run date of a backfill"},
    "tuned": {
        "help": "stored winners of tune_ranker, to train with instead of tuning again"
    },
    "live_table": {
        "choices": list(following.LIVE_TABLE_SOURCES),
        "help": "the live table to update",
    },
    "inbox": {"help": "folder in which the live table's deliveries land"},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions in the plan modules whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in (*DAILY_MODULES, *OTHER_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _assignment(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="routebasket",
        description="Suggested orders for route-based sales.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(jobs()), metavar="JOB")
    parser.add_argument(
        "--input", help="folder with the input tables, each as <name>.parquet"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="the day before the visits"
    )
    parser.add_argument(
        "--batch-date",
        type=date.fromisoformat,
        help="the sales extract, if not the run date's",
    )
    for option, help_text in {
        "--table": "location of one input, such as sales_extract=PATH or candidates=PATH",
        "--scope": "such as company=30 or routes=[20001,20002]",
        "--rule": "such as route_days=30 or stock_basis=null",
        "--model": "such as factors=20",
        "--prefix": "how a table's delivered files are named, such as sales_extract=billing_",
        "--heading": "a column's heading in them, such as sku=Article or visit_plan.route=Tour",
    }.items():
        parser.add_argument(
            option,
            type=_assignment,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
    parser.add_argument(
        "--order-folder",
        help="folder of published order files, in place of order_history",
    )
    parser.add_argument(
        "--result",
        help="new Parquet folder for the returned rows; otherwise a few are shown",
    )
    for param_name, option_kwargs in JOB_OPTIONS.items():
        parser.add_argument(
            _to_cli_flag(param_name), default=argparse.SUPPRESS, **option_kwargs
        )
    return parser


def _to_cli_flag(param_name: str) -> str:
    return "--" + param_name.replace("_", "-")


def _build_settings(args: argparse.Namespace) -> Settings:
    if args.run_date is None:
        raise ValueError(f"{args.job} needs --run-date")
    scope_kwargs = dict(args.scope)
    rule_kwargs = dict(args.rule)
    if scope_kwargs.get("routes") is not None:
        scope_kwargs["routes"] = tuple(scope_kwargs["routes"])
    if rule_kwargs.get("weight_override") is not None:
        rule_kwargs["weight_override"] = WeightOverride(
            **rule_kwargs["weight_override"]
        )
    model = Model(**dict(args.model))
    return Settings(
        args.run_date,
        args.batch_date,
        scope=Scope(**scope_kwargs),
        rules=Rules(**rule_kwargs),
        model=model,
    )


def _build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments. Raises ``ValueError`` for missing or unsupported options."""
    job_params = inspect.signature(jobs()[args.job]).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in JOB_OPTIONS
    }
    for name in JOB_OPTIONS:
        if name in job_kwargs and name not in job_params:
            raise ValueError(f"{args.job} takes no {_to_cli_flag(name)}")
        if (
            name not in job_kwargs
            and name in job_params
            and job_params[name].default is inspect.Parameter.empty
        ):
            raise ValueError(f"{args.job} needs {_to_cli_flag(name)}")
    if "settings" in job_params:
        job_kwargs["settings"] = _build_settings(args)
    if "naming" in job_params:
        overrides = (args.prefix, args.heading)
        job_kwargs["naming"] = Naming(
            *({name: str(text) for name, text in pairs} for pairs in overrides)
        )
    elif args.prefix or args.heading:
        raise ValueError(f"{args.job} reads no delivered files")
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = _build_job_kwargs(args)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("routebasket").setLevel(logging.INFO)

    spark = build_session()
    try:
        inputs = Inputs(spark, args.input, args.order_folder, **dict(args.table))
        result_df = jobs()[args.job](spark, inputs, **job_kwargs)
    except InputError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
