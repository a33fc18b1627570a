"""Command-line interface. Run ``python -m quayside --help``, or pass ``quayside/__main__.py`` to ``spark-submit``."""

import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import DATASET_TYPES, SHOP_NAMES, get_dataset
from quayside.functions.paths import replace_path_root
from quayside.plans import maintenance, repair
from quayside.plans.changes import diff_versions
from quayside.plans.erasure import erase
from quayside.plans.ingest import IngestJob, open_table, run_job
from quayside.plans.load import WriteMode
from quayside.plans.run_all import MIXED_MODES, build_lake_jobs, run_all
from quayside.quality.values import SHOP_BOUNDS
from quayside.queries.registry import get_all_queries
from quayside.session import build_session
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sources.deliveries import READERS, read_as_arrived
from quayside.sources.notices import NOTICE_SCHEMA, AnnouncedFiles, TriggerRule
from quayside.storage import files
from quayside.storage.log import RecordLog
from quayside.streaming.arrivals import ArrivalRuns, NoticeRuns
from quayside.streaming.increments import drain
from quayside.streaming.loads import STREAM_MODES

Command = Callable[[SparkSession, Namespace], dict | DataFrame]
"""A subcommand handler. A dict result is printed as one line of JSON; a DataFrame is shown or saved."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = options.command(
        build_session(options.job_name, settings=options.settings), options
    )
    if isinstance(result, dict):
        print(json.dumps(result))
        return 1 if result.get("status") == "failed" else 0
    if options.output:
        result.write.save(options.output, options.format)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _open_target_table(spark: SparkSession, options: Namespace) -> Table:
    return open_table(spark, options.target_path, get_dataset(options.dataset_type))


def _get_load_settings(options: Namespace) -> dict:
    """Return the reader, lineage and validation settings shared by all load commands."""
    checks = {"check_types": options.check_types, "rules": dict(options.rule)}
    return {
        "reader": READERS[options.reader],
        "lineage_columns": options.lineage_columns,
        **checks,
    }


def _bounds(options: Namespace) -> dict:
    return SHOP_BOUNDS if options.check_ranges else {}


def _build_job(options: Namespace) -> IngestJob:
    return IngestJob(
        job_name=options.job_name,
        dataset_type=options.dataset_type,
        source_path=options.source_path,
        target_path=options.target_path,
        rejected_path=options.rejected_path,
        bounds=_bounds(options).get(get_dataset(options.dataset_type).name, ()),
        **_get_load_settings(options),
    )


def _build_lake_jobs(options: Namespace, modes: dict | None = None) -> list[IngestJob]:
    """Build the jobs for all three datasets. Rule names must have a dataset prefix, as in ``orders.free``."""
    jobs = build_lake_jobs(
        options.lake, modes, _bounds(options), **_get_load_settings(options)
    )
    dataset_by_rule = {name: name.partition(".")[0] for name, _ in options.rule}
    if unmatched_rules := [
        name for name in dataset_by_rule if dataset_by_rule[name] not in SHOP_NAMES
    ]:
        raise ValueError(f"name the rules {unmatched_rules} as DATASET.NAME")
    return [
        replace(
            job,
            rules={
                name: rule
                for name, rule in options.rule
                if dataset_by_rule[name] == job.dataset_type
            },
        )
        for job in jobs
    ]


def _read_source_files(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Read all files at the job's source path, treating each file as a separate batch."""
    source_files = [
        files.FileInfo(*row)
        for row in files.list_files_df(spark, job.source_path).collect()
    ]
    return read_as_arrived(spark, source_files, job.dataset, job.reader)


def _run_stream(
    spark: SparkSession, runs: ArrivalRuns, writer: DataStreamWriter, options: Namespace
) -> dict:
    """Process the backlog and stop, or run indefinitely with ``--every``. Return the latest outcome."""
    if options.every:
        query = writer.trigger(processingTime=f"{options.every} seconds").start()
        while not query.awaitTermination(options.every):
            runs.catch_up()
    else:
        drain(writer)
        runs.catch_up()
    outcomes = RecordLog(spark, runs.outcomes_path)
    return outcomes.get(last_number) if (last_number := outcomes.last_number()) else {}


def _ingest(spark: SparkSession, options: Namespace) -> dict:
    """Load the pending CSV files of one dataset, then archive them."""
    job = replace(
        _build_job(options),
        mode=options.mode,
        archive_path=options.archive_path,
        quarantine_path=options.quarantine_path,
        max_rejected_share=options.max_rejected_share,
    )
    report = run_job(spark, job)
    return {**report.counts, "warnings": report.warnings}


def _run_all(spark: SparkSession, options: Namespace) -> dict:
    """Load orders, order items and products in sequence, stopping at the first failure."""
    jobs = _build_lake_jobs(options, MIXED_MODES if options.mixed_modes else None)
    return run_all(spark, jobs, f"{options.lake}/outcomes", options.work_ahead)


def _watch_notifications(spark: SparkSession, options: Namespace) -> dict:
    """Watch a directory, loading and archiving files as they arrive."""
    job = replace(
        _build_job(options), mode=options.mode, archive_path=options.archive_path
    )
    runs = ArrivalRuns(spark, [job], f"{job.target_path}/outcomes")
    return _run_stream(spark, runs, runs.on_files(options.checkpoint), options)


def _on_notice(spark: SparkSession, options: Namespace) -> dict:
    """Load and archive files for all three datasets in response to object store event notifications."""
    bucket = AnnouncedFiles(spark, options.bucket, options.lake)
    jobs = [
        replace(job, known_as=bucket.announced_path)
        for job in _build_lake_jobs(options)
    ]
    for job in jobs:
        # In an object store, a dataset's directory does not exist until its first file is written.
        files.make_folder(spark, files.fixed_prefix(job.source_path))
    pending = Table(spark, f"{options.lake}/processed/pending_files")
    runs = NoticeRuns(
        jobs, f"{options.lake}/outcomes", pending, bucket.locate, options.work_ahead
    )
    events = spark.readStream.json(options.notices, NOTICE_SCHEMA)
    return _run_stream(
        spark,
        runs,
        runs.on_notices(events, TriggerRule(options.bucket), options.checkpoint),
        options,
    )


def _backfill(spark: SparkSession, options: Namespace) -> dict:
    """Backfill a date range from exports, leaving the files in place. The latest file takes precedence for each key."""
    job = _build_job(options)
    # Rejects from these files were already stored by the original load.
    target = replace(job.target(spark), rejects=None)
    report = repair.backfill(
        _read_source_files(spark, job), target, options.first_day, options.last_day
    )
    return {**report.counts, "warnings": report.warnings}


def _retract_file(spark: SparkSession, options: Namespace) -> dict:
    """Remove one source file's rows from a table, and restore the rows they overwrote using the archive."""
    job = _build_job(options)
    landing = files.base_folder(spark, job.source_path)
    archive = files.qualify_path(spark, options.archive_path)
    archived = _read_source_files(spark, replace(job, source_path=archive))
    deliveries = archived.withColumn(
        "source_file", replace_path_root(archived["source_file"], archive, landing)
    )
    target = job.target(spark)
    version = repair.roll_back_source_file(
        target, options.source_file, deliveries, target.table.version(options.origin)
    )
    return {"version": version.number, "rows_withdrawn": version.counts["rows_matched"]}


def _erase_users(spark: SparkSession, options: Namespace) -> dict:
    """Erase users from the order and item tables, their history and their rejects, and list the files to remove."""
    orders, items, _ = (job.target(spark) for job in build_lake_jobs(options.lake))
    return {
        "to_remove": erase(
            spark.read.text(options.users).toDF("user_id"), orders, items
        )
    }


def _recover_rejects(spark: SparkSession, options: Namespace) -> dict:
    """Reprocess a job's rejected rows with lenient timestamp parsing and insert those that become valid."""
    return {
        "rows_inserted": repair.recover_rejects(
            _build_job(options).target(spark)
        ).count()
    }


def _import_table(spark: SparkSession, options: Namespace) -> dict:
    """Initialize a table from an existing one in any format that Spark can read."""
    table = _open_target_table(spark, options)
    source_df = spark.read.format(options.format).load(options.source_path)
    return {"version": table.commit(writes.overwrite(table, source_df)).number}


def _read(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show or export a table's rows at the current or an earlier version."""
    table = _open_target_table(spark, options)
    return table.read(table.version(options.version) if options.version else None)


def _history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a table's version history with the metrics of each load."""
    return (
        _open_target_table(spark, options).history().orderBy("version", ascending=False)
    )


def _diff(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the rows that were removed and added between two versions of a table."""
    table = _open_target_table(spark, options)
    return diff_versions(
        table, table.version(options.before), table.version(options.after)
    )


def _restore(spark: SparkSession, options: Namespace) -> dict:
    """Restore a table to an earlier version."""
    return {
        "version": maintenance.restore(
            _open_target_table(spark, options), options.version
        ).number
    }


def _compact(spark: SparkSession, options: Namespace) -> dict:
    """Compact the small files in each date partition of a table."""
    version = maintenance.compact(_open_target_table(spark, options))
    return {"version": version.number, **version.counts}


def _list_unused_files(spark: SparkSession, options: Namespace) -> dict:
    """List a table's unused directories and files left by old versions and failed runs."""
    return {
        "unused": maintenance.unused_paths(
            _open_target_table(spark, options),
            options.keep_versions,
            options.grace_days,
        )
    }


def _expire_versions(spark: SparkSession, options: Namespace) -> dict:
    """Expire old versions of a table, and list the directories and files that can then be removed."""
    return {
        "to_remove": maintenance.expire_versions(
            _open_target_table(spark, options),
            options.keep_versions,
            options.grace_days,
        )
    }


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    return get_all_queries()[options.name](spark, options.data_dir)


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in get_all_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )


def _parse_named_rule(text: str) -> tuple[str, str]:
    name, _, condition = text.partition("=")
    if not name or not condition:
        raise ArgumentTypeError("write a rule as NAME=CONDITION")
    return name, condition


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--dataset-type", required=True, choices=DATASET_TYPES)
    parser.add_argument("--target-path", required=True, help="the folder of the table")


def _add_job_options(parser: ArgumentParser) -> None:
    _add_table_options(parser)
    parser.add_argument("--job-name", required=True)
    parser.add_argument(
        "--source-path", required=True, help="a folder, a file or a pattern"
    )
    parser.add_argument(
        "--rejected-path", required=True, help="the folder of the reject store"
    )
    _add_load_options(parser)


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--reader", choices=READERS, default="export", help="the kind of CSV file"
    )
    parser.add_argument(
        "--check-types",
        action="store_true",
        help="reject rows with a value that cannot be converted",
    )
    parser.add_argument(
        "--check-ranges",
        action="store_true",
        help="reject rows with an implausible value",
    )
    parser.add_argument(
        "--rule",
        type=_parse_named_rule,
        action="append",
        default=[],
        help="NAME=SQL; reject where it holds",
    )
    parser.add_argument(
        "--lineage-columns",
        action="store_true",
        help="also store each row's bucket and file name",
    )


def _add_archive_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive-path",
        help="by default the source folder with 'raw' replaced by 'archive'",
    )


def _add_retention_options(parser: ArgumentParser) -> None:
    parser.add_argument("--keep-versions", type=int, required=True)
    parser.add_argument(
        "--grace-days",
        type=float,
        default=maintenance.GRACE_DAYS,
        help="spare runs that are newer",
    )


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "lake", help="the folder that holds raw/, processed/ and rejected/"
    )


def _add_full_run_options(parser: ArgumentParser) -> None:
    _add_lake_options(parser)
    _add_load_options(parser)
    parser.add_argument(
        "--work-ahead",
        action="store_true",
        help="read all datasets at once, and commit them in turn",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="where the stream remembers what it has read",
    )
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="without it, stop when nothing is waiting",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    parser.add_argument("--format", default="parquet", help="the format of the output")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "quayside", description="Load CSV deliveries into validated, versioned tables."
    )
    parser.set_defaults(job_name="quayside", settings={})
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, _add_job_options, _add_archive_options
    )
    ingest_parser.add_argument(
        "--mode", type=WriteMode, choices=WriteMode, default=WriteMode.MERGE
    )
    ingest_parser.add_argument(
        "--quarantine-path",
        help="hold back files with too many rejects, and keep their rows here",
    )
    ingest_parser.add_argument(
        "--max-rejected-share", type=Fraction, default=IngestJob.max_rejected_share
    )

    run_all_parser = add_command("run-all", _run_all, _add_full_run_options)
    run_all_parser.add_argument(
        "--mixed-modes",
        action="store_true",
        help="merge orders, append items, overwrite products",
    )

    watch_parser = add_command(
        "watch",
        _watch_notifications,
        _add_job_options,
        _add_archive_options,
        _add_stream_options,
    )
    watch_parser.add_argument(
        "--mode", type=WriteMode, choices=STREAM_MODES, default=WriteMode.MERGE_LATEST
    )

    on_notice_parser = add_command(
        "on-notice", _on_notice, _add_full_run_options, _add_stream_options
    )
    on_notice_parser.add_argument(
        "--notices",
        required=True,
        help="the folder in which notices arrive as JSON lines",
    )
    on_notice_parser.add_argument(
        "--bucket", required=True, help="the name under which the notices know the lake"
    )

    backfill_parser = add_command("backfill", _backfill, _add_job_options)
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)

    add_command("recover", _recover_rejects, _add_job_options)

    withdraw_parser = add_command("withdraw", _retract_file, _add_job_options)
    withdraw_parser.add_argument(
        "--archive-path",
        required=True,
        help="the folder of all files that the table has taken",
    )
    withdraw_parser.add_argument(
        "--origin",
        type=int,
        default=0,
        help="the version from before the first of those files",
    )
    withdraw_parser.add_argument(
        "source_file", help="the file's path as the table's _source_file has it"
    )

    add_command("erase", _erase_users, _add_lake_options).add_argument(
        "--users", required=True, help="text with one user id per line"
    )

    adopt_parser = add_command("adopt", _import_table, _add_table_options)
    adopt_parser.add_argument("--source-path", required=True)
    adopt_parser.add_argument("--format", default="parquet")

    add_command("read", _read, _add_table_options, _add_output_options).add_argument(
        "--version", type=int
    )
    add_command("history", _history, _add_table_options, _add_output_options)

    diff_parser = add_command("diff", _diff, _add_table_options, _add_output_options)
    diff_parser.add_argument("before", type=int)
    diff_parser.add_argument("after", type=int)

    add_command("restore", _restore, _add_table_options).add_argument(
        "version", type=int
    )
    add_command("compact", _compact, _add_table_options)
    add_command(
        "unused", _list_unused_files, _add_table_options, _add_retention_options
    )
    add_command("expire", _expire_versions, _add_table_options, _add_retention_options)

    query_parser = add_command("query", _query, _add_output_options)
    query_parser.formatter_class, query_parser.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    # Queries register private tables under the standard table names, so they must not use a shared metastore.
    query_parser.set_defaults(settings={"spark.sql.catalogImplementation": "in-memory"})
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    query_parser.add_argument(
        "data_dir", help="a folder of stored deliveries and tables"
    )
    return parser
