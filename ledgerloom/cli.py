"""Run any entry point from the command line, or list them all."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from ledgerloom.catalog import AREAS, Query, get_all_queries, get_area_queries
from ledgerloom.plans.stages import StageFailed
from ledgerloom.session import build_session
from ledgerloom.sources.files import WRITE_OPTIONS

log = logging.getLogger("ledgerloom")


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the entry points")
    run_parser = subparsers.add_parser("run", help="run one entry point")
    run_parser.add_argument("name", help="one of the names that `list` shows")
    run_parser.add_argument(
        "data_dir", help="the folder of delivered tables, or a store to read"
    )
    run_parser.add_argument(
        "--store", help="where to keep tables (default: a new, empty store)"
    )
    run_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD (default: today)"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def _print_catalog() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _resolve_parameters(query: Query, args: argparse.Namespace) -> dict:
    accepted_params = list(inspect.signature(query).parameters)[2:]
    params = dict(args.set)
    if args.store:
        params["store_dir"] = args.store
    if args.run_date or "run_date" in accepted_params:
        params["run_date"] = args.run_date or date.today()
    if unknown_params := sorted(params.keys() - accepted_params):
        raise SystemExit(
            f"{args.name} takes the parameters {accepted_params}, not {unknown_params}"
        )
    try:
        inspect.signature(query).bind(None, args.data_dir, **params)
    except TypeError as error:
        raise SystemExit(f"{args.name}: {error}") from error
    return params


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if an input is missing or a stage fails permanently."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    query = get_all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"There is no entry point {args.name!r}; `list` shows them all"
        )
    params = _resolve_parameters(query, args)
    try:
        result_df = query(build_session(), args.data_dir, **params)
    except StageFailed:
        log.exception("The job has stopped; run it again to resume")
        return 1
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
    if args.output:
        options = WRITE_OPTIONS.get(args.format, {})
        result_df.write.save(args.output, args.format, **options)
    else:
        result_df.show(truncate=40)
    return 0
