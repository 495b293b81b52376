"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rampwise.errors import InputError
from rampwise.features.loads import DATED_FLIGHT_KEY
from rampwise.features.table import ExtractSettings
from rampwise.model.boosting import BoostingSettings
from rampwise.model.ensemble import DifficultyModel
from rampwise.model.explain import explain_scores
from rampwise.plans.corrections import DepartureTable
from rampwise.plans.exploration import (
    FEATURE_TABLE,
    explore,
    publish_charts,
    publish_features,
)
from rampwise.plans.full_run import run_all
from rampwise.plans.ingest import ingest
from rampwise.plans.insights import publish_insights
from rampwise.plans.rankings import StoredRankings, publish_rankings
from rampwise.plans.scoring import apply_model, publish_risk_scores, train_and_score
from rampwise.queries import (
    exploration,
    features,
    insights,
    intake,
    models,
    monitoring,
    operations,
    scores,
)
from rampwise.session import start_session
from rampwise.sources.csv_files import read_inbox
from rampwise.sources.csv_folder import CsvFolder
from rampwise.sources.csv_reports import report_path, write_report
from rampwise.sources.score_file import SCORE_FILE, read_score_file
from rampwise.sources.tables import RawTables, read_raw_tables, read_table, table_path
from rampwise.storage import exists
from rampwise.streaming.forecasts import LiveScores
from rampwise.streaming.live_table import read_raw_stream
from rampwise.streaming.loads import BagTotals, BookingTotals
from rampwise.streaming.scores import WATERMARK_DELAY, BucketOutcomes, WatchLists
from rampwise.streaming.traffic import HourlyCongestion, RouteRates

QUERIES = {
    name: function
    for module in (
        intake,
        features,
        exploration,
        scores,
        insights,
        models,
        monitoring,
        operations,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Maps each streaming job name to its class and streaming source tables.
STREAMS = {
    "booking-totals": (BookingTotals, ["bookings"]),
    "bag-totals": (BagTotals, ["bags"]),
    "congestion": (HourlyCongestion, ["flights"]),
    "route-rates": (RouteRates, ["flights"]),
    "watch-lists": (WatchLists, ["flight_risks"]),
    "bucket-outcomes": (BucketOutcomes, ["flights", "flight_risks"]),
    "scores": (LiveScores, ["flights"]),
}
# argparse options for the command handlers below, keyed by parameter name.
ARGUMENTS = {
    "extract": {"help": "folder with the raw tables, as Parquet or as CSV"},
    "csv_folder": {"help": "folder with the raw tables as CSV"},
    "parquet_folder": {"help": "folder with the raw tables as Parquet"},
    "inbox": {"help": "folder with one sub-folder per delivery"},
    "arrivals": {
        "help": "folder with one sub-folder per table, into which Parquet files arrive"
    },
    "output": {"help": "output folder, which later commands also read from"},
    "table": {"help": "folder of the stored table"},
    "risks": {"help": "Parquet table with flight_id and probability"},
    "load": {"help": "Parquet table of raw flights"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of the queries listed below",
    },
    "job": {"choices": list(STREAMS)},
    "model": {"help": "output folder of an earlier training"},
    "inputs": {
        "nargs": "+",
        "metavar": "FEATURE",
        "help": "the inputs of the model (default: all numeric ones)",
    },
    "disorder": {
        "help": "how far out of order rows may come for bucket-outcomes (default: %(default)s)"
    },
    "rows": {"type": int, "help": "rows to show (default: %(default)s)"},
    "flights": {
        "help": "Parquet table of raw flights: those to watch, or those to learn from"
    },
    "interval": {
        "help": "keep running with a batch per interval, such as '1 minute' (default: catch up and stop)"
    },
}
# Maps each settings class to its configurable fields, with their CLI flags and argparse options.
SETTINGS = {
    BoostingSettings: {
        "trees": (
            "--trees",
            {"type": int, "help": "trees per fold (default: %(default)s)"},
        ),
        "learning_rate": (
            "--learning-rate",
            {"type": float, "help": "step of each tree (default: %(default)s)"},
        ),
        "max_training_rows": (
            "--max-training-rows",
            {
                "type": int,
                "help": "most flights that a fold learns from (default: %(default)s)",
            },
        ),
    },
    ExtractSettings: {
        "time_formats": (
            "--time-formats",
            {
                "nargs": "+",
                "metavar": "PATTERN",
                "help": "other spellings of times, such as 'M/d/yyyy H:mm'",
            },
        ),
        "delay_minutes": (
            "--delay-minutes",
            {
                "type": float,
                "help": "delay from which a flight is difficult (default: %(default)s)",
            },
        ),
        "load_keys": (
            "--dated-loads",
            {
                "action": "store_const",
                "const": DATED_FLIGHT_KEY,
                "help": "match bookings and bags by day as well",
            },
        ),
        "keep_columns": (
            "--keep-columns",
            {"action": "store_true", "help": "keep further flight and airport columns"},
        ),
    },
}


def _load_raw_tables(spark: SparkSession, extract: str) -> RawTables:
    is_parquet = exists(spark, table_path(extract, "flights"))
    return (
        read_raw_tables(spark, extract)
        if is_parquet
        else CsvFolder.find(spark, extract).tables()
    )


def _run(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    boosting: BoostingSettings,
    settings: ExtractSettings,
    inputs: Sequence[str] | None = None,
) -> None:
    """run every stage that is not finished yet"""
    run_all(spark, csv_folder, output, boosting, settings, inputs).show(truncate=False)


def _ingest(spark: SparkSession, inbox: str, output: str) -> None:
    """load partner deliveries into standard tables"""
    write_report(
        ingest(read_inbox(spark, inbox), output), output, "deliveries"
    ).groupBy("status").count().show()


def _features(
    spark: SparkSession, extract: str, output: str, settings: ExtractSettings
) -> None:
    """write the feature table"""
    publish_features(_load_raw_tables(spark, extract), output, settings)


def _explore(
    spark: SparkSession, extract: str, output: str, settings: ExtractSettings
) -> None:
    """write the exploratory reports"""
    explore(_load_raw_tables(spark, extract), output, settings).show(vertical=True)


def _train(
    spark: SparkSession,
    extract: str,
    output: str,
    boosting: BoostingSettings,
    settings: ExtractSettings,
    inputs: Sequence[str] | None = None,
) -> None:
    """train the difficulty model and write the score file"""
    train_and_score(
        _load_raw_tables(spark, extract), output, boosting, settings, inputs
    )


def _predict(
    spark: SparkSession,
    model: str,
    extract: str,
    output: str,
    settings: ExtractSettings,
) -> None:
    """write the score file of another extract with a model that was trained earlier"""
    apply_model(model, _load_raw_tables(spark, extract), output, settings)


def _score(
    spark: SparkSession,
    extract: str,
    risks: str,
    output: str,
    settings: ExtractSettings,
) -> None:
    """write the score file from an outside forecaster's probabilities"""
    publish_risk_scores(
        _load_raw_tables(spark, extract), spark.read.parquet(risks), output, settings
    )


def _explain(spark: SparkSession, output: str) -> None:
    """split the trained scores into the points of each input"""
    explanations = explain_scores(
        DifficultyModel.load(spark, output), read_table(spark, output, FEATURE_TABLE)
    )
    write_report(explanations, output, "score_explanations")


def _rank(spark: SparkSession, output: str) -> None:
    """write the daily rankings of the score file"""
    publish_rankings(spark, report_path(output, SCORE_FILE), output)


def _insights(spark: SparkSession, output: str) -> None:
    """write the destination insights of the score file"""
    publish_insights(spark, report_path(output, SCORE_FILE), output)


def _charts(
    spark: SparkSession, extract: str, output: str, settings: ExtractSettings
) -> None:
    """write the data behind the overview charts"""
    score_file = report_path(output, SCORE_FILE)
    scored_flights = (
        read_score_file(spark, score_file) if exists(spark, score_file) else None
    )
    publish_charts(_load_raw_tables(spark, extract), scored_flights, output, settings)


def _refresh(spark: SparkSession, output: str, table: str) -> None:
    """add the new flights and scores of the score file to stored rankings"""
    StoredRankings(spark, table).add(
        read_score_file(spark, report_path(output, SCORE_FILE))
    )


def _merge(spark: SparkSession, load: str, table: str) -> None:
    """merge resent and corrected flights into the stored departures"""
    DepartureTable(spark, table).merge(spark.read.parquet(load))


def _follow(
    spark: SparkSession,
    job: str,
    arrivals: str,
    table: str,
    flights: str | None = None,
    interval: str | None = None,
    disorder: str = WATERMARK_DELAY,
) -> None:
    """keep a stored table current while files arrive"""
    job_cls, source_tables = STREAMS[job]
    streaming_job = (
        job_cls(spark, table, disorder=disorder)
        if job_cls is BucketOutcomes
        else job_cls(spark, table)
    )
    sources = [
        read_raw_stream(spark, f"{arrivals}/{name}", name) for name in source_tables
    ]
    if job_cls is WatchLists:
        if flights is None:
            raise InputError(f"{job} needs --flights")
        sources.append(spark.read.parquet(flights))
    if job_cls is LiveScores and flights is not None:
        streaming_job.train_once(spark.read.parquet(flights))
    streaming_job.start(*sources, interval=interval).awaitTermination()
    if job_cls is BucketOutcomes and (late_count := streaming_job.late_rows().count()):
        print(
            f"rampwise: {late_count} rows came {disorder} or more out of order and may not count; see {table}/late"
        )


def _show(spark: SparkSession, query: str, parquet_folder: str, rows: int = 20) -> None:
    """show the first rows of a ready-made query"""
    QUERIES[query](spark, parquet_folder).show(rows, truncate=False)


COMMANDS: dict[str, Callable[..., None]] = {
    "run": _run,
    "ingest": _ingest,
    "features": _features,
    "explore": _explore,
    "train": _train,
    "predict": _predict,
    "score": _score,
    "explain": _explain,
    "rank": _rank,
    "insights": _insights,
    "charts": _charts,
    "refresh": _refresh,
    "merge": _merge,
    "follow": _follow,
    "show": _show,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per handler from its signature. Parameters with defaults become optional arguments."""
    parser = argparse.ArgumentParser(
        prog="rampwise", description="Flight-operations analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8] (default: that of spark-submit)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            if parameter.annotation in SETTINGS:
                for field, (flag, kwargs) in SETTINGS[parameter.annotation].items():
                    subparser.add_argument(
                        flag,
                        dest=field,
                        default=getattr(parameter.annotation, field),
                        **kwargs,
                    )
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                subparser.add_argument(
                    f"--{parameter.name}",
                    default=parameter.default,
                    **ARGUMENTS[parameter.name],
                )

    show_parser = subparsers.choices["show"]
    show_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    show_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On ``InputError``, exit with an error message instead of a stack trace."""
    args = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    spark = start_session(args.pop("master"))
    for name, param_type in inspect.get_annotations(handler).items():
        if param_type in SETTINGS:
            args[name] = param_type(
                **{field: args.pop(field) for field in SETTINGS[param_type]}
            )
    try:
        handler(spark, **args)
    except InputError as error:
        sys.exit(f"rampwise: {error}")
