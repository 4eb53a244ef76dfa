"""The ``wardbook`` CLI: load, build, test and refresh a warehouse, and run streaming jobs and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardbook.catalog import QUERIES
from wardbook.inputs import open_inputs
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.plans import audit, build, end_to_end, load, refresh
from wardbook.plans.dictionary import build_data_dictionary
from wardbook.plans.load_by_header import load_by_header
from wardbook.quality import checks, suite
from wardbook.risk import prediction
from wardbook.session import create_session
from wardbook.sources import encounter_csv, tables, text_lines
from wardbook.storage.scratch import short_lived_stashes
from wardbook.storage.versions import MissingTableError
from wardbook.storage.warehouse import SCHEMAS, Warehouse
from wardbook.streaming import alerts, ingest, monitors, scoring, stays
from wardbook.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Process exit codes.
SUCCESS, FAILED_CHECKS, BAD_INPUT = 0, 1, 2

CHECK_LAYERS = {
    "source": suite.SOURCE_CHECKS,
    "staging": suite.STAGING_CHECKS,
    "marts": suite.MART_CHECKS,
    "all": suite.ALL_CHECKS,
}
FEED_JOBS = {
    "fact": stays.FactUpsert,
    "category-rates": stays.CategoryRates,
    "patient-totals": stays.PatientTotals,
    "feed-quality": monitors.FeedQuality,
    "dose-changes": monitors.DoseChanges,
    "hospital-windows": monitors.HospitalWindows,
    "alerts": alerts.ReadmissionAlerts,
}

_INPUT_ERRORS = (
    text_lines.MissingInputError,
    text_lines.InvalidInputError,
    MissingTableError,
    build.MalformedCodeError,
)
_MAX_DISPLAY_ROWS = 200

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    try:
        return options.command(options) or SUCCESS
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return BAD_INPUT


def load_command(options: Options) -> None:
    """Replace the raw tables from CSV files."""
    warehouse = _warehouse(options)
    load_encounters = load_by_header if options.by_header else load.load_encounters
    load_encounters(warehouse, options.encounters)
    if options.code_lists:
        load.load_code_lists(warehouse, options.code_lists)
    _show(load.count_loaded_rows(warehouse))
    _show(encounter_csv.profile_rows(warehouse.read(RAW_ENCOUNTERS)))
    _show(warehouse.read(load.REJECTED_LINES).groupBy("reason").count())


def import_command(options: Options) -> None:
    """Replace the raw encounter table from Parquet, ORC or JSON files."""
    warehouse = _warehouse(options)
    load.import_encounters(
        warehouse, warehouse.spark.read.format(options.format).load(options.encounters)
    )
    _show(load.count_loaded_rows(warehouse))


def build_command(options: Options) -> None:
    """Create the staging views and replace the marts."""
    warehouse = _warehouse(options)
    _show(build.inventory(warehouse, build.build(warehouse, options.strict_codes)))


def check_command(options: Options) -> int:
    """Run the declared data tests; exit with code 1 if any fails."""
    warehouse = _warehouse(options)
    needs_marts = options.layer in ("marts", "all")
    models = (
        build.open_models(warehouse) if needs_marts else build.create_views(warehouse)
    )
    return _report_results(
        checks.summarize_by_model(
            audit.run_data_tests(warehouse, models, CHECK_LAYERS[options.layer])
        )
    )


def run_command(options: Options) -> int:
    """Load, build and test in one resumable run; exit with code 1 if a data test fails."""
    warehouse = _warehouse(options)
    _show(
        end_to_end.run_pipeline(
            warehouse, options.encounters, options.code_lists, run_id=options.run_id
        )
    )
    return _report_results(
        checks.summarize_by_model(warehouse.read(audit.CHECK_RESULTS))
    )


def refresh_command(options: Options) -> None:
    """Apply feed messages to the raw table and the marts."""
    warehouse = _warehouse(options)
    feed_df = tables.read_feed(warehouse.spark, options.feed)
    with short_lived_stashes(warehouse.spark):
        _show(refresh.merge_feed(warehouse, feed_df).groupBy("origin").count())
        _show(refresh.refresh_marts(warehouse, feed_df).groupBy("touched").count())


def dictionary_command(options: Options) -> None:
    """Print every column of the raw table and the built models with its type, data tests and description."""
    warehouse = _warehouse(options)
    _show(
        build_data_dictionary(
            warehouse, [RAW_ENCOUNTERS, *build.open_models(warehouse)]
        ).drop("model_description")
    )


def reconcile_command(options: Options) -> int:
    """Reconcile the marts with the raw table and each other; exit with code 1 on a mismatch."""
    return _report_results(audit.reconcile(_warehouse(options)))


def quarantine_command(options: Options) -> None:
    """Split the raw table into valid rows and quarantined rows that fail validation."""
    _show(audit.quarantine(_warehouse(options)).groupBy("reasons").count())


def superseded_command(options: Options) -> None:
    """Print the directories of superseded table versions, which can be deleted."""
    for version_dir in _warehouse(options).superseded_folders():
        print(version_dir)


def ingest_command(options: Options) -> None:
    """Append CSV files to the raw table as they arrive in a directory, processing each exactly once."""
    job = ingest.CsvIngest(_warehouse(options), options.folder)
    source_df = text_lines.stream_text(
        job.spark, options.source, bytes_per_batch=options.bytes_per_batch
    )
    _run_stream(job, source_df, options)


def stream_command(options: Options) -> None:
    """Incrementally update a table as feed files arrive in a directory."""
    _run_feed_stream(
        FEED_JOBS[options.job](_get_or_create_session(options), options.folder), options
    )


def train_command(options: Options) -> None:
    """Train the readmission risk model on all stays and save it."""
    prediction.train(
        open_inputs(_get_or_create_session(options), options.data).fact
    ).save(options.model)


def score_command(options: Options) -> None:
    """Score the stays in incoming feed files with a saved model."""
    _run_feed_stream(
        scoring.RiskScores(
            _get_or_create_session(options), options.folder, options.model
        ),
        options,
    )


def query_command(options: Options) -> None:
    """Run a named query, and show its first rows or write the full result to a new directory."""
    result_df = QUERIES[options.name](_get_or_create_session(options), options.data)
    if options.output:
        result_df.write.format(options.format).option("header", True).save(
            options.output
        )
    else:
        _show(result_df)


def list_command(options: Options) -> None:
    """Print the named queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Hospital readmission analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    warehouse, files, stream, data, model = _build_parent_parsers()
    load_parser = add_command("load", load_command, warehouse, files)
    load_parser.add_argument(
        "--by-header",
        action="store_true",
        help="match columns by name, refusing incomplete files",
    )
    import_parser = add_command("import", import_command, warehouse)
    import_parser.add_argument(
        "--encounters", required=True, help="the files, with the 50 encounter columns"
    )
    import_parser.add_argument(
        "--format", choices=["parquet", "orc", "json"], default="parquet"
    )
    build_parser = add_command("build", build_command, warehouse)
    build_parser.add_argument(
        "--strict-codes", action="store_true", help="fail on a malformed diagnosis code"
    )
    add_command("test", check_command, warehouse).add_argument(
        "--layer", choices=CHECK_LAYERS, default="all"
    )
    add_command("run", run_command, warehouse, files).add_argument(
        "--run-id", help="skip what this run already finished"
    )
    add_command("refresh", refresh_command, warehouse).add_argument(
        "--feed", required=True, help="Parquet files of messages"
    )
    add_command("dictionary", dictionary_command, warehouse)
    add_command("reconcile", reconcile_command, warehouse)
    add_command("quarantine", quarantine_command, warehouse)
    add_command("superseded", superseded_command, warehouse)
    add_command("ingest", ingest_command, warehouse, stream)
    add_command("stream", stream_command, stream).add_argument("job", choices=FEED_JOBS)
    add_command("train", train_command, data, model)
    add_command("score", score_command, stream, model)
    query_parser = add_command("query", query_command, data)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument("--output", help="a folder that does not exist yet")
    query_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    add_command("list", list_command)
    return parser


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    parsers = warehouse, files, stream, data, model = [
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    ]
    warehouse.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    for layer, schema in SCHEMAS.items():
        warehouse.add_argument(
            f"--{layer}-schema",
            default=schema,
            help=f"catalog schema of this layer ({schema})",
        )
    files.add_argument(
        "--encounters", required=True, help="the encounter CSV file, folder or pattern"
    )
    files.add_argument("--code-lists", help="the code-list file")
    stream.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--folder", required=True, help="where the job keeps its checkpoint and tables"
    )
    stream.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    stream.add_argument(
        "--bytes-per-batch",
        type=int,
        help="work a backlog off in batches of about this size",
    )
    data.add_argument(
        "--data", required=True, help="a warehouse root, or a folder of Parquet tables"
    )
    model.add_argument("--model", required=True, help="the folder of the saved model")
    return parsers


def _get_or_create_session(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(options.master)


def _warehouse(options: Options) -> Warehouse:
    schemas = {layer: getattr(options, f"{layer}_schema") for layer in SCHEMAS}
    return Warehouse(_get_or_create_session(options), options.warehouse, schemas)


def _run_feed_stream(job: StreamJob, options: Options) -> None:
    _run_stream(
        job,
        tables.stream_feed(job.spark, options.source, options.bytes_per_batch),
        options,
    )


def _run_stream(job: StreamJob, source_df: DataFrame, options: Options) -> None:
    job.start(source_df, options.every).awaitTermination()
    _show(job.read())


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _report_results(results_df: DataFrame) -> int:
    """Show the per-table check results and return an exit code based on their ``passed`` column."""
    report = results_df.toArrow()
    _show(results_df.sparkSession.createDataFrame(report))
    return SUCCESS if all(report["passed"].to_pylist()) else FAILED_CHECKS
