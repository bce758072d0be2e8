"""The command line: ``python -m emberline COMMAND --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.archive import DetectionArchive
from emberline.jobs.evaluate import evaluate
from emberline.jobs.explore import explore
from emberline.jobs.full_run import prepare_files, run_from_files
from emberline.jobs.monthly_risk import MonthlyRiskCounts
from emberline.jobs.run_folder import RunFolder
from emberline.jobs.score import score_feed
from emberline.jobs.train import train
from emberline.models.zones import Zones
from emberline.plans.catalog import QUERIES
from emberline.runtime.session import build_session
from emberline.sources.tables import write_table
from emberline.streaming import activity, centres, deliveries, detections, zones
from emberline.streaming.feed import read_feed

Options = argparse.Namespace

# Each streaming job, with the option that names its further input, if it has one.
STREAMS = {
    "ingest": (deliveries.ingest, None),
    "score": (deliveries.score_risk, "trained"),
    "latest": (detections.latest_detections, None),
    "alerts": (detections.high_risk_alerts, None),
    "hourly": (activity.hourly_risk_counts, None),
    "areas": (activity.area_activity, "areas"),
    "episodes": (activity.cell_episodes, None),
    "zone-totals": (zones.zone_totals, "centres"),
    "adapt-centres": (centres.adaptive_centres, "centres"),
}
STREAM_INPUTS = {
    "trained": RunFolder,
    "areas": lambda spark, path: spark.read.parquet(path),
    "centres": lambda spark, path: Zones.from_table(spark.read.parquet(path)),
}


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Run all four stages, from raw files to the final insight row."""
    return run_from_files(
        spark,
        options.input,
        options.output,
        options.format,
        options.all_columns,
        options.resume,
        options.date_formats,
    )


def _prepare(spark: SparkSession, options: Options) -> None:
    """Stage one: clean raw detections and store the prepared table."""
    run = RunFolder(spark, options.output)
    prepare_files(
        run, options.input, options.format, options.all_columns, options.date_formats
    )


def _explore(spark: SparkSession, options: Options) -> DataFrame | None:
    """Stage two: store the summary statistics and the chart tables."""
    return explore(RunFolder(spark, options.output, options.prepared_csv)).get(
        "summary_stats"
    )


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Stage three: train and save the risk forest and the zones."""
    return train(RunFolder(spark, options.output, options.prepared_csv))


def _evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Stage four: score the saved models again and store the reports."""
    return evaluate(RunFolder(spark, options.output, options.prepared_csv))


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Score a feed with the models saved in the output folder."""
    return score_feed(
        RunFolder(spark, options.output), spark.read.parquet(options.feed)
    )


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Bring the stored archive and its monthly risk counts up to date from a feed, creating them if need be."""
    listed = spark.read.parquet(options.archive)
    feed = spark.read.parquet(options.feed)
    archive = DetectionArchive(spark, f"{options.output}/archive")
    counts = MonthlyRiskCounts(spark, f"{options.output}/monthly_risk")
    for stored in (archive, counts):
        if not stored.exists():
            stored.create(listed)
    archive.merge(feed)
    counts.apply(feed, listed)
    return counts.read().filter("n_removed + n_added > 0")


def _stream(spark: SparkSession, options: Options) -> DataFrame | None:
    """Keep a table current from the files that arrive in a feed folder."""
    job, needs = STREAMS[options.job]
    if needs and not getattr(options, needs):
        raise SystemExit(f"The {options.job} stream needs --{needs}.")
    further = [STREAM_INPUTS[needs](spark, getattr(options, needs))] if needs else []
    table = job(read_feed(spark, options.feed), options.output, *further)
    if options.every is None:
        return table.catch_up()
    table.start(processingTime=options.every).awaitTermination()
    return None


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the ready-made queries on a data folder."""
    result = QUERIES[options.name](spark, options.data)
    return (
        write_table(result, f"{options.output}/{options.name}")
        if options.output
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Analytics for satellite fire detections."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults.conf",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, needs_output: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.add_argument(
            "--output", required=needs_output, help="folder for the results"
        )
        added.set_defaults(action=action)
        return added

    run, prepare = command(_run), command(_prepare)
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages already finished in the output folder",
    )
    for reader in (run, prepare):
        reader.add_argument("input", nargs="+", help="raw files, folders or patterns")
        reader.add_argument("--format", choices=["csv", "parquet"], default="csv")
        reader.add_argument(
            "--standard-columns",
            dest="all_columns",
            action="store_false",
            help="keep exactly the twelve detection columns of CSV files instead of the columns they have",
        )
        reader.add_argument(
            "--date-format",
            dest="date_formats",
            action="append",
            default=[],
            metavar="FORMAT",
            help="how dates that are not ISO are written, such as dd/MM/yyyy; repeat it to try several in order",
        )
    for stage in (_explore, _train, _evaluate):
        command(stage).add_argument(
            "--prepared-csv",
            help="start from this prepared CSV instead of stage one's table",
        )

    score = command(_score)
    merge = command(_merge)
    stream = command(_stream)
    for consumer in (score, merge, stream):
        consumer.add_argument("--feed", required=True, help="Parquet deliveries")
    merge.add_argument(
        "--archive",
        required=True,
        help="Parquet detections that the stored tables start from",
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument("--trained", help="output folder of a training run")
    stream.add_argument("--areas", help="Parquet table of watched areas")
    stream.add_argument("--centres", help="Parquet table of zone centres")

    query = command(_query, needs_output=False)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and show the start of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    result = options.action(build_session(options.master), options)
    if result is not None:
        result.show(50, truncate=40)
