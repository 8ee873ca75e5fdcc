"""The arguments of each command."""

import argparse
from collections.abc import Callable
from datetime import date, datetime

from playa.cli.commands import STREAMS, Commands
from playa.jobs.full_run import STEPS
from playa.registry import get_all_queries, get_reports
from playa.tables import specs

_AddCommand = Callable[[Callable[[Commands], None]], argparse.ArgumentParser]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playa", description="A lakehouse for county drought and weather."
    )
    parser.add_argument(
        "--config", default="config/lakehouse.toml", help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable[[Commands], None]) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        command.description = method.__doc__
        command.set_defaults(command=method)
        return command

    _add_load_commands(add)
    _add_maintenance_commands(add)
    _add_read_commands(add)
    return parser


def _add_load_commands(add: _AddCommand) -> None:
    add(Commands.run).add_argument(
        "steps", nargs="*", help=f"only some of {', '.join(STEPS)}"
    )
    add(Commands.catch_up).add_argument(
        "moment", type=datetime.fromisoformat, help="the run's scheduled time"
    )
    add(Commands.load_history)
    add(Commands.load_catalog)
    add(Commands.append_history)
    add(Commands.append_newest)

    daily = add(Commands.weather_daily)
    backfill = add(Commands.weather_backfill)
    daily.add_argument(
        "run_at",
        nargs="+",
        type=datetime.fromisoformat,
        help="such as 2026-04-17T05:00",
    )
    backfill.add_argument("start", type=date.fromisoformat)
    backfill.add_argument("end", type=date.fromisoformat)

    submit = add(Commands.submit)
    submit.add_argument("feed", choices=["drought_records", "county_weather"])
    submit.add_argument("path", help="a Parquet file or folder with rows of that feed")
    add(Commands.merge_inbox)
    add(Commands.store_gold)
    add(Commands.stream).add_argument("job", choices=STREAMS)


def _add_maintenance_commands(add: _AddCommand) -> None:
    compact = add(Commands.compact)
    delete = add(Commands.delete)
    export = add(Commands.export)
    widen = add(Commands.add_column)
    for command in (
        compact,
        delete,
        export,
        widen,
        add(Commands.truncate),
        add(Commands.superseded),
    ):
        command.add_argument(
            "table",
            choices=specs.SPECS_BY_SOURCE,
            metavar="table",
            help="one of %(choices)s",
        )
    for command in (compact, export):
        command.add_argument(
            "--years", nargs="+", type=int, help="only these partitions"
        )
    widen.add_argument("column")
    widen.add_argument("type", help="such as double")
    add(Commands.expire_history).add_argument(
        "moment", type=datetime.fromisoformat, help="the horizon"
    )
    delete.add_argument("--where", required=True)
    export.add_argument("target", help="such as catalog.database.table")
    export.add_argument(
        "--using", default="iceberg", help="the target's format; default: %(default)s"
    )


def _add_read_commands(add: _AddCommand) -> None:
    sql, as_of, report, query = map(
        add, [Commands.sql, Commands.as_of, Commands.report, Commands.query]
    )
    sql.add_argument("statement")
    as_of.add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2026-01-01T00:00"
    )
    for command, names in ((report, get_reports()), (query, get_all_queries())):
        command.add_argument(
            "name", choices=sorted(names), metavar="name", help="one of %(choices)s"
        )
        command.add_argument(
            "--set", dest="settings", action="append", default=[], metavar="NAME=VALUE"
        )
    query.add_argument("data_dir")
    for command in (sql, as_of, report, query):
        command.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
    add(Commands.queries)
