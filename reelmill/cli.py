"""Load film data into a warehouse, keep it current, and run reports on it."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from reelmill.operators.validation import ValidationError
from reelmill.plans import catalog, rating_loads, warehouse
from reelmill.queries import inputs
from reelmill.queries.index import JOBS
from reelmill.session import build_session
from reelmill.sinks.destination import Destination
from reelmill.sinks.table import BATCH_ROWS, LoadReport, TableExistsError
from reelmill.sources.csv_files import HeaderError
from reelmill.sources.tables import stream_table
from reelmill.streaming.films import LiveCatalog, LiveInfoboxes
from reelmill.streaming.ratings import (
    GenreActivity,
    LiveRatingCounts,
    RatingLoader,
    RatingSessionizer,
)

# Maps each streaming job name to its job class and input table.
STREAMS = {
    "load-ratings": (RatingLoader, "ratings"),
    "rating-counts": (LiveRatingCounts, "ratings"),
    "genre-activity": (GenreActivity, "ratings"),
    "rating-sessions": (RatingSessionizer, "ratings"),
    "infoboxes": (LiveInfoboxes, "wiki_records"),
    "catalog": (LiveCatalog, "catalog_updates"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (FileNotFoundError, HeaderError, TableExistsError, ValidationError) as error:
        raise SystemExit(f"reelmill: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, needs_destination: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--to", required=needs_destination, help="a folder or a JDBC URL"
        )
        subparser.add_argument(
            "--jdbc-options",
            type=Path,
            help="a JSON file of Spark JDBC options, such as user and password",
        )
        return subparser

    load_parser = add_command("load", _load)
    for source in ("infoboxes", "catalog", "ratings"):
        load_parser.add_argument(source, help="a file, folder or glob")
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop before any write if a catalog value can't be typed",
    )
    load_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="the infobox files hold one page per line",
    )

    exports_parser = add_command("load-exports", _load_exports)
    for source in ("catalog", "ratings"):
        exports_parser.add_argument(source, help="a file, folder or glob")

    append_parser = add_command("append-export", _append_export)
    append_parser.add_argument("export", help="a file, folder or glob")
    append_parser.add_argument(
        "--piece-rows",
        type=int,
        default=BATCH_ROWS,
        help="the number of rows in each piece",
    )

    add_command("append-ratings", _append_ratings).add_argument("folder")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("folder", help="where Parquet files arrive")
    stream_parser.add_argument(
        "--every",
        help='keep polling at this interval, such as "1 minute"; else stop when caught up',
    )
    stream_parser.add_argument(
        "--data-dir",
        help="the landed tables, from which genre-activity takes the catalog",
    )

    run_parser = add_command("run", _run_job, needs_destination=False)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of landed tables")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )
    return parser


def _build_destination(args: argparse.Namespace) -> Destination:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Destination.at(
        build_session(args.master),
        args.to,
        {key: str(value) for key, value in options.items()},
    )


def _print_report(report: LoadReport) -> None:
    status = (
        "already stored"
        if report.skipped
        else f"{report.rows} rows in {report.seconds:.1f} s"
    )
    print(f"{report.table}: {status}")


def _load(args: argparse.Namespace) -> None:
    """Load the film warehouse from infobox, catalog and rating files."""
    paths = args.infoboxes, args.catalog, args.ratings
    for report in warehouse.load_warehouse(
        *paths, _build_destination(args), args.strict, args.json_lines
    ):
        _print_report(report)


def _load_exports(args: argparse.Namespace) -> None:
    """Load the clean catalog and the ratings from CSV exports, without infoboxes."""
    for report in warehouse.load_exports(
        args.catalog, args.ratings, _build_destination(args)
    ):
        _print_report(report)


def _append_export(args: argparse.Namespace) -> None:
    """Append a ratings export of any size to a loaded warehouse, in restartable pieces."""
    for batch in warehouse.append_ratings(
        args.export, _build_destination(args), args.piece_rows
    ):
        status = (
            "already stored"
            if batch.skipped
            else f"stored after {batch.elapsed_seconds:.1f} s"
        )
        print(
            f"piece {batch.piece_no}: rows {batch.first_row} to {batch.last_row} {status}"
        )


def _append_ratings(args: argparse.Namespace) -> None:
    """Append the rating files of a folder that haven't been loaded yet."""
    rating_loads.append_deliveries(args.folder, _build_destination(args)).orderBy(
        "file_no", ascending=False
    ).show()


def _run_stream(args: argparse.Namespace) -> None:
    """Keep a table current from files that arrive in a folder."""
    job_class, table = STREAMS[args.job]
    if job_class is GenreActivity and not args.data_dir:
        raise SystemExit("reelmill: genre-activity needs --data-dir")
    destination = _build_destination(args)
    sources = [stream_table(destination.spark, args.folder, table)]
    if job_class is GenreActivity:
        sources.append(
            catalog.film_genres(inputs.clean_catalog(destination.spark, args.data_dir))
        )
    job_class(destination).start(*sources, every=args.every).awaitTermination()


def _run_job(args: argparse.Namespace) -> None:
    """Run a job on the landed tables, and print its result or store it under the job's name."""
    job = JOBS[args.job]
    destination = _build_destination(args)
    job_kwargs = (
        {"destination": destination}
        if "destination" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(destination.spark, args.data_dir, **job_kwargs)
    if args.to:
        _print_report(destination.table(args.job).replace(result_df))
    else:
        result_df.show(args.rows, truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that can be run."""
    for name, job in JOBS.items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
