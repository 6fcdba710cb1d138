"""Build, refresh and inspect a lake of playlist tables."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playstrata import schemas
from playstrata.analytics import queries as analytics_queries
from playstrata.ingest import lines
from playstrata.ingest import queries as ingest_queries
from playstrata.layers import queries as layer_queries
from playstrata.layers import updates
from playstrata.layers.corrections import Correction, build_change_table
from playstrata.learning import queries as learning_queries
from playstrata.plans import build, inspection, migration, refresh, rollback, serving
from playstrata.plans import queries as plan_queries
from playstrata.quality import queries as quality_queries
from playstrata.quality import validation
from playstrata.session import start_session
from playstrata.sources.lake import GOLD, SILVER, SUMMARY, Lake
from playstrata.sources.raw import RawFolder
from playstrata.sources.tables import FolderTable
from playstrata.streaming import activity, entries
from playstrata.streaming import lines as line_streams
from playstrata.streaming import queries as streaming_queries

_log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        layer_queries,
        ingest_queries,
        quality_queries,
        analytics_queries,
        streaming_queries,
        learning_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job name to its class and the feeds it needs from the initial export.
_STREAM_JOBS = {
    job_class.name: (job_class, feeds)
    for job_class, feeds in [
        (line_streams.TrackLineIngest, []),
        (line_streams.PlaylistUpserts, []),
        (entries.EntryUpserts, [schemas.TRACKS]),
        (entries.PlaylistFigures, [schemas.TRACKS]),
        (entries.ListingEdits, [schemas.TRACKS]),
        (activity.ActivityFeed, [schemas.PLAYLISTS, schemas.TRACKS]),
        (activity.NewSongs, [schemas.TRACKS]),
        (activity.ArtistActivity, []),
        (activity.EditSessions, []),
    ]
}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print its result DataFrame, if any, and log the elapsed time."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playstrata").setLevel(logging.INFO)
    spark = start_session(f"playstrata {args.command}")
    start_time = time.perf_counter()
    result_df = args.run(spark, args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    _log.info("%s took %.2f s", args.command, time.perf_counter() - start_time)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build silver and gold from one batch."""
    build.full_build(_open_raw_folder(spark, args), _lake(spark, args), args.batch)
    return _footprint(spark, args)


def _versioned_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build versioned tables around wide entries, then merge later playlist batches."""
    raw_folder = _open_raw_folder(spark, args)
    lake = _lake(spark, args)
    build.versioned_build(
        raw_folder, lake, args.batch, args.later_playlists, args.correction
    )
    return _footprint(spark, args)


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the silver tables of another lake, plain, Delta or versioned, and build gold."""
    migration.import_lake(Lake(spark, args.source), _lake(spark, args), args.batches)
    return _footprint(spark, args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert one batch into silver and rebuild gold. Safe to run again after a failure."""
    corrections_df = (
        build_change_table(spark, args.correction) if args.correction else None
    )
    refresh.refresh(
        _open_raw_folder(spark, args), _lake(spark, args), args.batch, corrections_df
    )
    return _footprint(spark, args)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert several batches in order, skipping those already applied, and rebuild gold."""
    lake = _lake(spark, args)
    report_df = refresh.backfill(_open_raw_folder(spark, args), lake, args.batches)
    serving.build_gold(lake)
    return report_df


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of change rows to the playlists and rebuild the summary."""
    lake = _lake(spark, args)
    updates.correct_playlists(
        lake, FolderTable(spark, args.changes).read(schemas.CORRECTIONS)
    )
    serving.build_gold(lake)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return silver and gold to their state just before a batch."""
    rollback.roll_back(_lake(spark, args), args.batch)
    return _history(spark, args)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a batch's tracks, store its clean and faulty rows apart, and count the faults."""
    tracks_df = (
        _open_raw_folder(spark, args).file(f"{schemas.TRACKS}_{args.batch}").read()
    )
    return (
        validation.validate_tracks(tracks_df, _lake(spark, args))
        .groupBy("reason")
        .count()
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split JSON-lines files into typed rows and a quarantine; with --batch, also refresh the lake from them."""
    lake, feed = _lake(spark, args), args.feed
    lines_df = lines.read_files(spark, args.files)
    if args.batch:
        refresh.refresh_from_lines({feed: lines_df}, lake, args.batch)
    else:
        lines.load_lines(lines_df, feed, lake)
    return inspection.row_counts(
        lake, [lines.accepted_table(feed), lines.quarantine_table(feed)]
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files in an inbox, from where it last stopped."""
    job_class, feeds = _STREAM_JOBS[args.job]
    if feeds and not (args.input and args.batch):
        raise SystemExit(
            f"The job {args.job} starts from an export: give --input and --batch."
        )
    job = job_class(
        _lake(spark, args),
        *(_open_raw_folder(spark, args).read(feed, args.batch) for feed in feeds),
    )
    job.start(args.inbox, args.interval, args.max_bytes).awaitTermination()
    return job.result()


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show ten rows of every silver and gold table."""
    return inspection.preview(_lake(spark, args))


def _footprint(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows, files and bytes of every silver and gold table."""
    return inspection.measure_storage(_lake(spark, args)).orderBy("layer", "table_name")


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the newest commits of every silver and gold table."""
    return inspection.history(_lake(spark, args))


def _stale(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the data folders that only old versions or failed writes use."""
    return inspection.find_stale_segments(
        _lake(spark, args), keep_versions=args.keep
    ).orderBy("folder")


def _compare_formats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the gold summary as Parquet and JSON, check that they agree, and time loading each."""
    return inspection.compare_formats(_lake(spark, args).read(SUMMARY), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query on an archive of Parquet tables, and show its first rows or store them all."""
    result_df = QUERIES[args.name](spark, args.archive)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _open_raw_folder(spark: SparkSession, args: argparse.Namespace) -> RawFolder:
    return RawFolder(spark, args.input, args.format, args.infer_schema)


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.plain)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_lake_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--lake", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--plain",
            nargs="+",
            default=[],
            choices=[SILVER, GOLD],
            help="layers of plain Parquet",
        )
        return subparser

    def add_batch_command(
        name: str, handler: Callable, required: bool = True, multi_batch: bool = False
    ) -> argparse.ArgumentParser:
        subparser = add_lake_command(name, handler)
        subparser.add_argument(
            "--input",
            required=required,
            help="folder of tracks_<batch> and playlists_<batch> files",
        )
        subparser.add_argument(
            "--format", default="json", help="format and extension of those files"
        )
        subparser.add_argument(
            "--infer-schema",
            action="store_true",
            help="convert drifted types, in an extra pass",
        )
        if multi_batch:
            subparser.add_argument(
                "--batches",
                required=required,
                nargs="+",
                help="batch names, oldest first",
            )
        else:
            subparser.add_argument(
                "--batch", required=required, help="batch name, such as v1"
            )
        return subparser

    correction_kwargs = {
        "type": Correction.from_json,
        "help": 'such as {"playlist_id": 7, "playlist_name": "Road trip"}',
    }

    add_batch_command("build", _build)
    subparser = add_batch_command("versioned-build", _versioned_build)
    subparser.add_argument("--later-playlists", nargs="+", default=[], metavar="BATCH")
    subparser.add_argument("--correction", **correction_kwargs)
    subparser = add_lake_command("import", _import)
    subparser.add_argument(
        "--source", required=True, help="root folder of the lake to copy"
    )
    subparser.add_argument(
        "--batches",
        nargs="+",
        default=[],
        help="the batches that it holds, oldest first",
    )
    add_batch_command("refresh", _refresh).add_argument(
        "--correction", action="append", **correction_kwargs
    )
    add_batch_command("backfill", _backfill, multi_batch=True)
    add_lake_command("correct", _correct).add_argument("--changes", required=True)
    add_lake_command("roll-back", _roll_back).add_argument(
        "--batch", required=True, help="the first batch to undo"
    )
    add_batch_command("validate", _validate)

    subparser = add_lake_command("ingest", _ingest)
    subparser.add_argument("--feed", required=True, choices=schemas.FEED_SCHEMAS)
    subparser.add_argument(
        "--files",
        required=True,
        help="a file, folder or glob pattern; paths sort oldest first",
    )
    subparser.add_argument(
        "--batch", help="a name for this delivery, under which silver records it"
    )

    subparser = add_batch_command("stream", _stream, required=False)
    subparser.add_argument("job", choices=_STREAM_JOBS)
    subparser.add_argument("--inbox", required=True)
    subparser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    subparser.add_argument(
        "--max-bytes",
        type=int,
        help="cut a backlog into micro-batches of about this size",
    )

    add_lake_command("preview", _preview)
    add_lake_command("footprint", _footprint)
    add_lake_command("history", _history)
    add_lake_command("stale", _stale).add_argument(
        "--keep", type=int, default=1, help="versions to keep per table"
    )
    add_lake_command("compare-formats", _compare_formats).add_argument(
        "--output", required=True
    )

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    subparser.add_argument("--archive", required=True)
    subparser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    return parser
