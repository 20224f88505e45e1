"""Command-line interface with one subcommand per job. A failed job exits with status 1."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayhouse.domain.ticks import BY_EVENT_TIME, FEED_SCHEMA, REQUIRED_SCHEMA
from quayhouse.functions.time import timestamp_literal
from quayhouse.jobs import incremental_models, posts, refresh, tick_history, ticks
from quayhouse.operators.keyed import MergeRule
from quayhouse.plans.project import Project, run_project
from quayhouse.plans.statements import query_tables
from quayhouse.registry import all_queries
from quayhouse.session import build_session
from quayhouse.sources.datasets import stream_parquet
from quayhouse.sources.jdbc import JdbcSource, Source, read_source
from quayhouse.streaming import aggregates, alerts, ingest
from quayhouse.streaming.runner import StreamRun
from quayhouse.tables import (
    AppendOnceTable,
    CopyOnWriteTable,
    MergeOnReadTable,
    Target,
    catalog,
)
from quayhouse.tables.append_once import FILE_BYTES
from quayhouse.tables.entry import SavedTable

log = logging.getLogger("quayhouse")

Arguments = argparse.Namespace

# Batch jobs that take a session, a source DataFrame and a target.
_TABLE_JOBS_BY_COMMAND = {
    "archive-ticks": tick_history.archive_ticks,
    "update-daily-candles": incremental_models.update_daily_candles,
    "update-venue-totals": incremental_models.update_venue_totals,
    "insert-posts": posts.insert_posts,
    "ingest-new-posts": posts.ingest_new_posts,
    "extend-post-history": posts.extend_post_history,
}
# Streaming jobs that take a session, a landing folder, a target and a StreamRun.
_FILE_STREAM_JOBS = {
    "stream-feed": ingest.ingest_feed,
    "stream-posts": ingest.ingest_post_files,
}
# Streaming jobs that take a tick stream, a target and a StreamRun.
_TICK_STREAM_JOBS = {
    "stream-ticks": ingest.ingest_tick_stream,
    "stream-history": ingest.land_ticks,
    "stream-late-ticks": ingest.route_late_ticks,
    "stream-candles": aggregates.maintain_minute_candles,
    "stream-alerts": alerts.raise_price_alerts,
}
# Streaming jobs that must not split a load across micro-batches.
_WHOLE_LOAD_STREAM_COMMANDS = ("stream-late-ticks", "stream-alerts")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit status, creating a session if ``spark`` is omitted."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    # Built-in queries run without the metastore so that their scratch tables do not persist.
    session = spark or build_session(
        f"quayhouse {args.command}",
        metastore=args.run is not _run_query,
        settings=dict(args.conf),
    )
    try:
        args.run(session, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        if spark is None:
            session.stop()
    log.info("%s succeeded", args.command)
    return 0


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Print a few source rows without truncation."""
    ticks.preview_source(spark, _build_source(args), args.rows, args.order_by)


def _ingest_ticks(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a keyed table with the latest source row per key."""
    ticks.ingest_ticks(
        spark,
        _build_source(args),
        _build_target(args),
        _rule(args),
        buckets=args.buckets,
    )


def _ingest_new_ticks(spark: SparkSession, args: Arguments) -> None:
    """Upsert the source batches newer than the table's high-water mark."""
    ticks.ingest_new_ticks(spark, _build_source(args), _build_target(args))


def _ingest_posts(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the post table from line-delimited JSON, inferring the schema."""
    posts.ingest_posts(spark, args.input, _build_target(args), args.load_time)


def _ingest_posts_typed(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the post table from multi-line JSON files using the declared schema."""
    posts.ingest_posts_typed(
        spark, args.input, _build_target(args), args.load_time, args.parallelism
    )


def _run_table_job(spark: SparkSession, args: Arguments) -> None:
    _TABLE_JOBS_BY_COMMAND[args.command](
        spark, read_source(spark, _build_source(args)), _build_target(args)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the tick history for a date range."""
    tick_history.backfill_days(
        spark, read_source(spark, _build_source(args)), _build_target(args), *args.days
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load and validate a keyed table, then rebuild the SQL models if any are specified."""
    project = _load_project(args) if args.project or args.select else None
    required_schema = REQUIRED_SCHEMA if args.select and not args.project else None
    load = refresh.TableLoad(
        _build_source(args),
        _build_target(args),
        _rule(args),
        args.buckets,
        required_schema,
    )
    tables = {"ticks": load.target.table, **dict(args.input_table)}
    refresh.refresh_tables(spark, [load], project, tables)


def _run_models(spark: SparkSession, args: Arguments) -> None:
    """Build and test a project of SQL models in dependency order."""
    run = run_project(
        spark, _load_project(args), args.folder, dict(args.input_table), args.database
    )
    log.info("The log is in %s", run.log_file)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement against the registered tables."""
    _write_or_show(query_tables(spark, args.statement, dict(args.parameter)), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a folder of datasets."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register an existing Parquet folder and its partitions in the catalog."""
    catalog.register_table(
        spark, _build_target(args).table, args.folder, None, args.partition_by
    )


def _read_folder(spark: SparkSession, args: Arguments) -> None:
    """Read a table's current rows from its target folder, bypassing the catalog."""
    _write_or_show(_open_table(spark, _build_target(args)).read_folder(), args)


def _reregister(spark: SparkSession, args: Arguments) -> None:
    """Re-register a table from its target folder."""
    _open_table(spark, _build_target(args)).reopen()


def _delete(spark: SparkSession, args: Arguments) -> None:
    """Delete the source's keys from a keyed table so that late rows cannot restore them."""
    keys = read_source(spark, _build_source(args))
    MergeOnReadTable.open(spark, _build_target(args)).delete(
        keys, timestamp_literal(args.as_of)
    )


def _replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Upsert feed messages quarantined only for a known non-ISO timestamp format."""
    ingest.replay_quarantine(spark, _build_target(args))


def _compact_small_files(spark: SparkSession, args: Arguments) -> None:
    """Compact the small partitions of an append-only table's completed loads."""
    AppendOnceTable(spark, _build_target(args), args.record_id).compact(args.file_bytes)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a keyed table's pending changes into its base files."""
    MergeOnReadTable.open(spark, _build_target(args)).compact(args.through)


def _expire_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Expire all but a keyed table's latest snapshots and print the folders left unused."""
    for folder in MergeOnReadTable.open(spark, _build_target(args)).retain_latest(
        args.keep
    ):
        print(folder)


def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that a table of any type no longer uses."""
    target = _build_target(args)
    if catalog.get_table_type(spark, target.table) != "VIEW":
        folders = CopyOnWriteTable(spark, target).free_storage()
    elif "definition" in catalog.properties(spark, target.table):
        folders = MergeOnReadTable.open(spark, target).clean()
    else:
        folders = AppendOnceTable(spark, target, args.record_id).clean()
    for folder in folders:
        print(folder)


def _roll_back_load(spark: SparkSession, args: Arguments) -> None:
    """Roll back one load of a keyed table and show the affected rows."""
    _write_or_show(
        MergeOnReadTable.open(spark, _build_target(args)).withdraw(args.batch), args
    )


def _read_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Read a keyed table as of a batch, or only the changes since an earlier batch."""
    table = MergeOnReadTable.open(spark, _build_target(args))
    if args.after is None:
        _write_or_show(table.snapshot(args.batch), args)
    else:
        _write_or_show(table.changed_between(args.after, args.batch), args)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    sink_args = _build_target(args), _build_stream_run(args)
    if args.command in _FILE_STREAM_JOBS:
        _FILE_STREAM_JOBS[args.command](spark, args.input, *sink_args)
    else:
        _TICK_STREAM_JOBS[args.command](_read_tick_stream(spark, args), *sink_args)


def _stream_turnover(spark: SparkSession, args: Arguments) -> None:
    """Maintain turnover per coin category over a one-hour sliding window."""
    stream = _read_tick_stream(spark, args)
    coins = spark.table(args.coins)
    aggregates.maintain_category_turnover(
        stream, coins, _build_target(args), _build_stream_run(args)
    )


def _read_tick_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_parquet(spark, args.input, FEED_SCHEMA, args.batch_bytes)


def _open_table(
    spark: SparkSession, target: Target
) -> MergeOnReadTable | CopyOnWriteTable:
    if "definition" in SavedTable.load(spark, target).properties:
        return MergeOnReadTable.in_folder(spark, target)
    return CopyOnWriteTable(spark, target)


def _build_source(args: Arguments) -> Source:
    if args.jdbc_url is None:
        return args.source
    options = (
        tomllib.loads(args.jdbc_options.read_text("utf-8")) if args.jdbc_options else {}
    )
    return JdbcSource(
        args.jdbc_url,
        args.source,
        args.jdbc_driver,
        tuple(args.split_by),
        args.ranges,
        options={name: str(value) for name, value in options.items()},
    )


def _build_target(args: Arguments) -> Target:
    return Target(args.table, args.folder, args.database)


def _rule(args: Arguments) -> MergeRule:
    return MergeRule(tuple(args.key), (*args.order_by, *args.tie_break))


def _build_stream_run(args: Arguments) -> StreamRun:
    size_options = {"buckets": args.buckets, "batch_bytes": args.batch_bytes}
    return StreamRun(args.checkpoint, args.interval, **size_options)


def _load_project(args: Arguments) -> Project:
    project = Project.load(args.project) if args.project else Project.bundled()
    return project.needed_for(*args.select) if args.select else project


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output, mode="errorifexists")
    else:
        df.show(args.rows, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


_KEY_VALUE_KWARGS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_COLUMN_LIST_KWARGS = {"nargs": "+", "default": (), "metavar": "COLUMN"}

_SOURCE_ARGS = {
    "--source": {
        "required": True,
        "help": "a Parquet path, or with --jdbc-url a database table",
    },
    "--jdbc-url": {},
    "--jdbc-driver": {"metavar": "CLASS"},
    "--jdbc-options": {
        "type": Path,
        "help": "a TOML file of options such as user and password",
    },
    "--split-by": {
        **_COLUMN_LIST_KWARGS,
        "help": "numeric columns along which to cut the table into ranges",
    },
    "--ranges": {
        "type": int,
        "default": 1,
        "help": "the number of parallel connections",
    },
}
_LOCATION_ARGS = {
    "--folder": {"required": True, "help": "where the files are stored"},
    "--database": {"default": "default"},
}
_TARGET_ARGS = {
    "--table": {"required": True, "help": "the name in the catalog"},
    **_LOCATION_ARGS,
}
_BUCKET_ARGS = {
    "--buckets": {"type": int, "help": "bucket a large keyed table, to merge it faster"}
}
_MERGE_RULE_ARGS = {
    **_BUCKET_ARGS,
    "--key": {**_COLUMN_LIST_KWARGS, "default": BY_EVENT_TIME.key},
    "--order-by": {
        **_COLUMN_LIST_KWARGS,
        "default": BY_EVENT_TIME.order_by,
        "help": "the greatest row wins",
    },
    "--tie-break": {
        **_COLUMN_LIST_KWARGS,
        "help": "decides between rows that are equal in --order-by",
    },
}
_INPUT_ARGS = {"--input": {"required": True, "help": "the folder of input files"}}
_FILE_LOAD_ARGS = {
    **_INPUT_ARGS,
    **_TARGET_ARGS,
    "--load-time": {"type": datetime.fromisoformat, "help": "by default, now"},
}
_PROJECT_ARGS = {
    "--project": {"help": "a folder of SQL models; by default the bundled project"},
    "--select": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "only these and what they depend on",
    },
    "--input-table": {
        **_KEY_VALUE_KWARGS,
        "help": "the catalog name of a table that the models read",
    },
}
_STREAM_ARGS = {
    **_INPUT_ARGS,
    **_TARGET_ARGS,
    **_BUCKET_ARGS,
    "--checkpoint": {"required": True},
    "--interval": {
        "help": "such as '30 seconds'; without it the job ends when it has caught up"
    },
}
_OUTPUT_ARGS = {
    "--output": {
        "help": "a new folder for the whole result; without it some rows are printed"
    },
    "--rows": {"type": int, "default": 20},
}
_BATCH_BYTES_ARGS = {
    "--batch-bytes": {"type": int, "help": "the most input for one micro-batch"}
}
_RECORD_ID_ARGS = {
    "--record-id": {"default": "seq", "help": "the id column of an append-only table"}
}
_BATCH_ARGS = {"--batch": {"type": int, "required": True}}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayhouse", description="Keyed ingestion on Spark."
    )
    parser.add_argument("--conf", **_KEY_VALUE_KWARGS, help="a Spark setting")
    parser.set_defaults(batch_bytes=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_groups: dict, job: Callable | None = None
    ) -> None:
        summary = (job or handler).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for group in arg_groups:
            for flag, kwargs in group.items():
                subparser.add_argument(flag, **kwargs)

    int_kwargs = {"type": int}
    date_range_kwargs = {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "metavar": ("FIRST", "LAST"),
    }
    query_args = {
        "name": {"choices": sorted(all_queries())},
        "--data": {"required": True},
    }

    add_command(
        "preview",
        _preview,
        _SOURCE_ARGS,
        {"--rows": {**int_kwargs, "default": 10}, "--order-by": _COLUMN_LIST_KWARGS},
    )
    add_command(
        "refresh", _refresh, _SOURCE_ARGS, _TARGET_ARGS, _MERGE_RULE_ARGS, _PROJECT_ARGS
    )
    add_command(
        "ingest-ticks", _ingest_ticks, _SOURCE_ARGS, _TARGET_ARGS, _MERGE_RULE_ARGS
    )
    add_command("ingest-new-ticks", _ingest_new_ticks, _SOURCE_ARGS, _TARGET_ARGS)
    add_command("ingest-posts", _ingest_posts, _FILE_LOAD_ARGS)
    add_command(
        "ingest-posts-typed",
        _ingest_posts_typed,
        _FILE_LOAD_ARGS,
        {"--parallelism": int_kwargs},
    )
    for name, job in _TABLE_JOBS_BY_COMMAND.items():
        add_command(name, _run_table_job, _SOURCE_ARGS, _TARGET_ARGS, job=job)
    add_command(
        "backfill", _backfill, _SOURCE_ARGS, _TARGET_ARGS, {"--days": date_range_kwargs}
    )
    for name, job in {**_FILE_STREAM_JOBS, **_TICK_STREAM_JOBS}.items():
        add_command(
            name,
            _run_stream,
            _STREAM_ARGS,
            {} if name in _WHOLE_LOAD_STREAM_COMMANDS else _BATCH_BYTES_ARGS,
            job=job,
        )
    coins_args = {"--coins": {"default": "coins"}}
    add_command(
        "stream-turnover", _stream_turnover, _STREAM_ARGS, _BATCH_BYTES_ARGS, coins_args
    )
    add_command("replay-quarantine", _replay_quarantine, _TARGET_ARGS)
    add_command("read-folder", _read_folder, _TARGET_ARGS, _OUTPUT_ARGS)
    add_command("reopen", _reregister, _TARGET_ARGS)
    as_of_args = {"--as-of": {"type": datetime.fromisoformat, "required": True}}
    add_command("delete", _delete, _SOURCE_ARGS, _TARGET_ARGS, as_of_args)
    file_size_args = {"--file-bytes": {**int_kwargs, "default": FILE_BYTES}}
    add_command(
        "merge-files",
        _compact_small_files,
        _TARGET_ARGS,
        _RECORD_ID_ARGS,
        file_size_args,
    )
    add_command(
        "register", _register, _TARGET_ARGS, {"--partition-by": _COLUMN_LIST_KWARGS}
    )
    add_command(
        "snapshot",
        _read_snapshot,
        _TARGET_ARGS,
        _BATCH_ARGS,
        {"--after": int_kwargs},
        _OUTPUT_ARGS,
    )
    add_command("compact", _compact, _TARGET_ARGS, {"--through": int_kwargs})
    add_command(
        "retain",
        _expire_snapshots,
        _TARGET_ARGS,
        {"--keep": {**int_kwargs, "required": True}},
    )
    add_command("unused", _list_unused_folders, _TARGET_ARGS, _RECORD_ID_ARGS)
    add_command("withdraw", _roll_back_load, _TARGET_ARGS, _BATCH_ARGS, _OUTPUT_ARGS)
    add_command("run-models", _run_models, _LOCATION_ARGS, _PROJECT_ARGS)
    add_command(
        "sql",
        _run_sql,
        {"statement": {}, "--parameter": _KEY_VALUE_KWARGS},
        _OUTPUT_ARGS,
    )
    add_command("query", _run_query, query_args, _OUTPUT_ARGS)
    return parser
