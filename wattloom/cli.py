"""The command line: list the jobs, run one, or run the service."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from wattloom import jobs
from wattloom.session import build_session
from wattloom.streaming.service import Service
from wattloom.streaming.settings import ServiceSettings


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run one job over stored tables")
    run_parser.add_argument("job", choices=jobs.__all__, metavar="job")
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="arguments of the job"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    run_parser.set_defaults(command=_run)

    serve_parser = subparsers.add_parser("serve", help="run the streaming service")
    serve_parser.add_argument(
        "settings_file", help="TOML file with the source, feeds and tables"
    )
    serve_parser.add_argument(
        "--every", help='trigger such as "1 minute"; without it, catch up and end'
    )
    serve_parser.set_defaults(command=_serve)
    return parser


def _list(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(getattr(jobs, name)).splitlines()[0]
        for name in jobs.__all__
    }
    print("\n".join(f"{name:32} {summary}" for name, summary in summaries.items()))


def _run(options: argparse.Namespace) -> None:
    job = getattr(jobs, options.job)
    settings = _parse_job_settings(job, options.settings)
    result_df = job(build_session(options.master), options.data_dir, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _serve(options: argparse.Namespace) -> None:
    settings = ServiceSettings.from_toml(options.settings_file)
    Service(build_session(options.master), settings, options.every).run()


def _parse_job_settings(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` settings, casting each to the type of its default (`str` if None)."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }
    settings = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise SystemExit(
                f"{job.__name__} cannot take '{assignment}'. Its settings: {valid_names}"
            )
        value_type = str if defaults[name] is None else type(defaults[name])
        try:
            settings[name] = (
                {"true": True, "false": False}[raw_value]
                if value_type is bool
                else value_type(raw_value)
            )
        except (KeyError, ValueError):
            raise SystemExit(
                f"{name} must be of type {value_type.__name__}, not '{raw_value}'"
            ) from None
    return settings
