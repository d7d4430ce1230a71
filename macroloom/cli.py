"""Command-line interface. See `python -m macroloom --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.jobs.publish import Publication
from macroloom.plans import (
    documents,
    economics,
    feeds,
    history,
    observations,
    publishing,
    quality,
    records,
    sheets,
    steps,
    streams,
)
from macroloom.session import build_session
from macroloom.sources.snapshots import export_documents
from macroloom.sources.tables import Tables
from macroloom.storage import Folder, Versions
from macroloom.streaming.observations import (
    start_latest_premiums,
    start_month_close,
    start_refresh,
)
from macroloom.streaming.payloads import (
    start_feed_health,
    start_ingest,
    start_refresh_from_responses,
)
from macroloom.streaming.runtime import (
    BYTES_PER_BATCH,
    StreamOptions,
    read_parquet_stream,
)
from macroloom.streaming.workbooks import (
    start_cpi_workbooks,
    start_refresh_from_workbooks,
)

PLANS = (
    publishing,
    feeds,
    sheets,
    documents,
    records,
    observations,
    history,
    quality,
    economics,
    streams,
    steps,
)

# For each streaming job: its source table, its start function, and the readers for its additional inputs.
STREAMS = {
    "ingest": ("payloads", start_ingest, [Tables.catalog]),
    "feed_health": ("payloads", start_feed_health, []),
    "month_close": ("observations", start_month_close, []),
    "latest_premiums": ("observations", start_latest_premiums, []),
    "refresh": (
        "observations",
        start_refresh,
        [Tables.catalog, Tables.initial_history],
    ),
    "refresh_from_responses": (
        "payloads",
        start_refresh_from_responses,
        [Tables.catalog, Tables.initial_history],
    ),
    "cpi_workbooks": ("workbooks", start_cpi_workbooks, [Tables.initial_history]),
    "refresh_from_workbooks": (
        "workbooks",
        start_refresh_from_workbooks,
        [Tables.catalog, Tables.header_rules, Tables.initial_history],
    ),
}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `macroloom.plans`, keyed by name."""
    return {
        name: member
        for module in PLANS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args.action(build_session(args.local), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    query = available_queries()[args.name]
    parameters = inspect.signature(query).parameters
    if args.output and "out_dir" not in parameters:
        raise SystemExit(
            f"{args.name} keeps no output of its own; use --result to save its rows"
        )
    if args.carry and "carry" not in parameters:
        raise SystemExit(f"--carry does not apply to {args.name}")
    query_kwargs = {"out_dir": args.output, "carry": args.carry}
    result = query(
        spark,
        args.input,
        **{name: value for name, value in query_kwargs.items() if value},
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.input)
    table, start_stream, input_readers = STREAMS[args.name]
    stream = read_parquet_stream(tables.location(table), table, args.bytes_per_batch)
    output = Versions(Folder(spark, args.output))
    options = StreamOptions(args.every, args.state_partitions)
    start_stream(
        stream, output, *(read(tables) for read in input_readers), options=options
    ).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    versions = Versions(Folder(spark, args.output))
    if not versions.last():
        raise SystemExit(f"nothing has been published in {args.output}")
    export_documents(Publication(versions).documents(), Folder(spark, args.to))


def _list_replaced(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Versions(Folder(spark, args.output)).replaced_folders():
        print(folder.path)


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )

    parser = argparse.ArgumentParser(
        prog="macroloom", description="Build and publish panels of economic series."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the queries and jobs")

    run = commands.add_parser("run", parents=[session], help="run a query or job once")
    run.add_argument(
        "name",
        choices=available_queries(),
        metavar="NAME",
        help="a name that `list` shows",
    )
    run.add_argument("--input", required=True, help="the folder of input tables")
    run.add_argument("--output", help="the folder in which a job commits its versions")
    run.add_argument(
        "--result",
        help="a new folder for the returned rows; by default the first ones are shown",
    )
    run.add_argument(
        "--carry",
        action="store_true",
        help="let full_refresh also remember the state in --output",
    )
    run.set_defaults(action=_run)

    watch = commands.add_parser(
        "watch", parents=[session], help="follow the files that land in an input table"
    )
    watch.add_argument("name", choices=STREAMS)
    watch.add_argument("--input", required=True, help="the folder of input tables")
    watch.add_argument(
        "--output", required=True, help="the folder for the versions and the checkpoint"
    )
    watch.add_argument(
        "--every",
        help='an interval such as "1 minute"; by default it stops when it has caught up',
    )
    watch.add_argument("--bytes-per-batch", type=int, default=BYTES_PER_BATCH)
    watch.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; by default as for shuffles",
    )
    watch.set_defaults(action=_watch)

    export = commands.add_parser(
        "export",
        parents=[session],
        help="copy the latest documents to a file per entity",
    )
    export.add_argument(
        "--output", required=True, help="the output folder of a publishing job"
    )
    export.add_argument("--to", required=True, help="a new folder for the files")
    export.set_defaults(action=_export)

    replaced = commands.add_parser(
        "replaced",
        parents=[session],
        help="list the version folders that may be removed",
    )
    replaced.add_argument("--output", required=True, help="the output folder of a job")
    replaced.set_defaults(action=_list_replaced)
    return parser
