"""Jobs that turn raw financial data into bankruptcy risk scores and investment recommendations."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from goingconcern.functions.fields import CsvDialect
from goingconcern.functions.risk import HIGH_RISK_THRESHOLD
from goingconcern.jobs.backtest import run_backtest
from goingconcern.jobs.catalog import SqlCatalog
from goingconcern.jobs.consolidate import run_consolidation
from goingconcern.jobs.end_to_end import run_end_to_end
from goingconcern.jobs.ingest import ingest_folder
from goingconcern.jobs.load import (
    control_totals,
    run_load,
    run_external_load,
    run_staged_load,
    join_sources,
)
from goingconcern.jobs.promotion import run_promotion
from goingconcern.jobs.refresh import run_cycle, run_refresh
from goingconcern.jobs.scoring import run_scoring
from goingconcern.jobs.training import run_training
from goingconcern.jobs.upsert import run_upsert
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import VALIDATION
from goingconcern.learning.store import ModelStore
from goingconcern.operators.replies import build_recommendations
from goingconcern.plans import (
    cleaning,
    exploration,
    files,
    loading,
    matching,
    modelling,
    monitoring,
)
from goingconcern.session import build_session
from goingconcern.sources.inputs import (
    read_labelled_sources,
    read_ratio_sources,
    read_source,
)
from goingconcern.sources.labelled import import_labelled
from goingconcern.sources.tables import AppendTable, KeyedTable, Lake, SnapshotTable
from goingconcern.streaming.alerts import run_alerts
from goingconcern.streaming.batches import read_inbox
from goingconcern.streaming.daily_risk import run_daily_risk
from goingconcern.streaming.risk_changes import run_risk_changes
from goingconcern.streaming.unify import run_unify

QUERIES = {
    name: query
    for module in (
        loading,
        files,
        matching,
        cleaning,
        exploration,
        modelling,
        monitoring,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _threshold(text: str) -> float | None:
    if text == "tuned":
        return None
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(
            f"expected 'tuned' or a probability from 0 to 1, not {text}"
        )
    return float(text)


_KEY_VALUE_OPTIONS = {
    "type": _key_and_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_FLAG_OPTIONS = {"action": "store_true"}

_ARGUMENTS = {
    "job_name": {"help": "name under which the job remembers the files it has taken"},
    "run_id": {"help": "give the same id again to resume a stopped run"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "data_dir": {"help": "folder with the source tables, each named <table>.parquet"},
    "inbox_dir": {
        "help": "folder with one subfolder of arriving Parquet files per source table"
    },
    "landing_dir": {"help": "folder with one subfolder of CSV and TXT files per feed"},
    "financials_dir": {"help": "folder of CSV files with financial statements"},
    "ratios_dir": {"help": "folder of CSV files with analysts' ratios"},
    "profiles_dir": {"help": "folder of CSV files with company profiles"},
    "table": {
        "help": "the labelled table: a catalog name, or a folder written with a slash"
    },
    "catalog_dir": {"help": "folder of the published SQL names"},
    "statement": {"help": "SQL over the published names"},
    "cutoffs": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "days such as 2024-07-01",
    },
    "summary_dir": {"help": "folder of the table that sums up the result"},
    "target_dir": {"help": "folder of the table to write"},
    "quarantine_dir": {"help": "folder of the table that takes what can't be loaded"},
    "staging_dir": {"help": "folder for the staged files"},
    "model_dir": {"help": "folder of the saved models"},
    "lake_dir": {"help": "root folder of the lake"},
    "--name": {"help": "also keep the table in the Spark catalog under this name"},
    "--no-bookmarks": {
        **_FLAG_OPTIONS,
        "help": "take all files, even those that earlier runs took",
    },
    "--separator": {
        "default": CsvDialect.separators,
        "help": "default: comma, tab or pipe",
    },
    "--quote": {"default": CsvDialect.quote, "help": "default: %(default)s"},
    "--multi-line": {**_FLAG_OPTIONS, "help": "allow line breaks inside quotes"},
    "--quarantine": {
        "help": "set unusable lines and files aside here instead of stopping"
    },
    "--target": {
        "default": "bankrupt",
        "help": "the label's column; default: %(default)s",
    },
    "--scored": {
        "help": "publish this table of the score job instead of the logged replies"
    },
    "--kind": {
        "default": "parquet",
        "help": "jdbc or a file format; default: %(default)s",
    },
    "--option": {
        **_KEY_VALUE_OPTIONS,
        "help": "an option of the target, such as path, url or dbtable",
    },
    "--set": {
        **_KEY_VALUE_OPTIONS,
        "help": "a hyperparameter, such as presets=high_quality or time_limit=60",
    },
    "--threshold": {
        "type": _threshold,
        "default": HIGH_RISK_THRESHOLD,
        "help": "High Risk from this probability up, or 'tuned' for the model's own threshold",
    },
    "--every": {"help": "keep running at this interval, such as '30 seconds'"},
    "--lake": {"help": "root folder for what the query stores along the way"},
    "--save-to": {"help": "store the whole result in this folder"},
}
_DIALECT_ARGS = ("--separator", "--quote", "--multi-line")


def _build_dialect(args: Namespace) -> CsvDialect:
    return CsvDialect(args.separator, args.quote, args.multi_line)


def _read_inbox_table(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_inbox(spark, f"{args.inbox_dir}/{table}", table)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Outer-join new statement and ratio CSV files, and append them to the warehouse table."""
    target = AppendTable(spark, args.target_dir, args.name)
    source_dirs = (args.financials_dir, args.ratios_dir)
    options = {"bookmarks": not args.no_bookmarks, "dialect": _build_dialect(args)}
    run = run_load(spark, args.job_name, *source_dirs, target, **options)
    print(
        f"Run {run.number}:",
        ", ".join(f"{name}={count}" for name, count in run.totals.items()),
    )


def _outside_load(spark: SparkSession, args: Namespace) -> None:
    """Outer-join new statement and ratio files, stage them, and append to a file or JDBC target."""
    source_dirs = (args.financials_dir, args.ratios_dir)
    run_external_load(
        spark,
        args.job_name,
        *source_dirs,
        args.kind,
        dict(args.option),
        args.staging_dir,
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of statements and ratios into a table with one current row per company."""
    target = KeyedTable(spark, args.target_dir, ["company_id"], args.name)
    quarantine = AppendTable(spark, args.quarantine_dir)
    run_upsert(*read_ratio_sources(spark, args.data_dir), target, quarantine)


def _staged_load(spark: SparkSession, args: Namespace) -> None:
    """Load the joined rows into a file or JDBC target through staging; print control totals."""
    joined_df = join_sources(*read_ratio_sources(spark, args.data_dir))
    loaded_df = run_staged_load(
        joined_df, args.kind, dict(args.option), args.staging_dir
    )
    if args.kind == "jdbc":
        # Use the staged data to avoid reading the whole external table over one JDBC connection.
        loaded_df = SnapshotTable(spark, args.staging_dir).read()
    control_totals(loaded_df).show(len(joined_df.columns), truncate=False)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Consolidate all landed CSV and TXT files into one cleaned, labelled row per company."""
    target = SnapshotTable(spark, args.target_dir, args.name)
    run_consolidation(
        spark, args.landing_dir, target, SnapshotTable(spark, args.quarantine_dir)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each newly landed file into the raw zone exactly once."""
    print("Run", ingest_folder(args.landing_dir, Lake(spark, args.lake_dir)))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly landed files, and upsert the affected companies into the labelled table."""
    target = KeyedTable(spark, args.target_dir, ["company_id"], args.name)
    run_refresh(args.landing_dir, Lake(spark, args.lake_dir), target)


def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly landed files, refresh the warehouse, retrain, and score each new profile."""
    run_cycle(args.landing_dir, Lake(spark, args.lake_dir))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit, validate and save models on a stored labelled table; print the leaderboard."""
    settings = TrainingSettings.from_hyperparameters(dict(args.set))
    labelled_df = import_labelled(spark, args.table, args.target)
    training = run_training(labelled_df, settings, args.model_dir)
    training.leaderboard(spark).show(len(training.ranking), truncate=False)


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain, and deploy the new model only if its validation F1 beats the deployed one's."""
    settings = TrainingSettings.from_hyperparameters(dict(args.set))
    run_promotion(
        import_labelled(spark, args.table, args.target), args.model_dir, settings
    )
    ModelStore(spark, args.model_dir).table("decision").show()


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest each cutoff date, and print the subsequent bankruptcy rate per recommendation."""
    target = SnapshotTable(spark, args.target_dir)
    summary = SnapshotTable(spark, args.summary_dir)
    run_backtest(
        *read_labelled_sources(spark, args.data_dir), args.cutoffs, target, summary
    )
    summary.read().orderBy("cutoff", "recommendation").show(2 * len(args.cutoffs))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the unified, features, labels and scored tables to the persistent SQL catalog."""
    catalog = SqlCatalog(spark, args.catalog_dir)
    catalog.publish_companies(*read_labelled_sources(spark, args.data_dir))
    if args.scored:
        catalog.publish_scores(SnapshotTable(spark, args.scored).read())
    else:
        catalog.publish_scores(
            build_recommendations(read_source(spark, args.data_dir, "endpoint_log"))
        )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the published tables, and print the first rows."""
    SqlCatalog(spark, args.catalog_dir).sql(args.statement).show(truncate=40)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score profiles from CSV files, assigning each a probability, risk tier and recommendation."""
    target = SnapshotTable(spark, args.target_dir, args.name)
    input_dirs = (args.model_dir, args.profiles_dir)
    quarantine = SnapshotTable(spark, args.quarantine) if args.quarantine else None
    options = {
        "threshold": args.threshold,
        "dialect": _build_dialect(args),
        "quarantine": quarantine,
    }
    run_scoring(spark, *input_dirs, target, **options).show()


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: load the lake and warehouse, train, and score each new company."""
    hyperparameters = {"threshold_split": VALIDATION, **dict(args.set)}
    settings = TrainingSettings.from_hyperparameters(hyperparameters)
    run_end_to_end(
        spark, args.data_dir, Lake(spark, args.lake_dir), args.run_id, settings
    ).show()


def _watch_sources(spark: SparkSession, args: Namespace) -> None:
    """Update the labelled company table as statements, ratios and filings arrive."""
    streams = (
        _read_inbox_table(spark, args, table)
        for table in ("financials", "ratios", "bankruptcies")
    )
    run_unify(*streams, Lake(spark, args.lake_dir), args.name, args.every)


def _watch_profiles(spark: SparkSession, args: Namespace) -> None:
    """Score profiles as they arrive, and raise an alert for each High Risk one."""
    profiles_df = _read_inbox_table(spark, args, "company_profiles")
    run_alerts(
        profiles_df,
        args.model_dir,
        Lake(spark, args.lake_dir),
        args.threshold,
        args.every,
    )


def _watch_risk_changes(spark: SparkSession, args: Namespace) -> None:
    """Record each endpoint response that moves a company between Low Risk and High Risk."""
    responses_df = _read_inbox_table(spark, args, "endpoint_log")
    run_risk_changes(responses_df, Lake(spark, args.lake_dir), every=args.every)


def _watch_daily_risk(spark: SparkSession, args: Namespace) -> None:
    """Update the daily dashboard of scoring calls, failures and High Risk responses."""
    responses_df = _read_inbox_table(spark, args, "endpoint_log")
    run_daily_risk(responses_df, Lake(spark, args.lake_dir), every=args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against the source tables, and print the first rows."""
    query = QUERIES[args.query]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, args.data_dir, **({"out_dir": args.lake} if accepts_out_dir else {})
    )
    if args.save_to:
        result_df = SnapshotTable(spark, args.save_to).replace(result_df)
    result_df.show(truncate=40)


_COMMANDS = {
    "load": (
        _load,
        ("job_name", "financials_dir", "ratios_dir", "target_dir"),
        ("--name", "--no-bookmarks", *_DIALECT_ARGS),
    ),
    "outside-load": (
        _outside_load,
        ("job_name", "financials_dir", "ratios_dir", "staging_dir"),
        ("--kind", "--option"),
    ),
    "upsert": (_upsert, ("data_dir", "target_dir", "quarantine_dir"), ("--name",)),
    "staged-load": (_staged_load, ("data_dir", "staging_dir"), ("--kind", "--option")),
    "consolidate": (
        _consolidate,
        ("landing_dir", "target_dir", "quarantine_dir"),
        ("--name",),
    ),
    "ingest": (_ingest, ("landing_dir", "lake_dir"), ()),
    "refresh": (_refresh, ("landing_dir", "lake_dir", "target_dir"), ("--name",)),
    "cycle": (_cycle, ("landing_dir", "lake_dir"), ()),
    "train": (_train, ("table", "model_dir"), ("--target", "--set")),
    "promote": (_promote, ("table", "model_dir"), ("--target", "--set")),
    "backtest": (_backtest, ("data_dir", "target_dir", "summary_dir", "cutoffs"), ()),
    "publish": (_publish, ("data_dir", "catalog_dir"), ("--scored",)),
    "sql": (_sql, ("catalog_dir", "statement"), ()),
    "score": (
        _score,
        ("model_dir", "profiles_dir", "target_dir"),
        ("--name", "--threshold", "--quarantine", *_DIALECT_ARGS),
    ),
    "run-all": (_run_all, ("data_dir", "lake_dir", "run_id"), ("--set",)),
    "watch-sources": (_watch_sources, ("inbox_dir", "lake_dir"), ("--name", "--every")),
    "watch-profiles": (
        _watch_profiles,
        ("inbox_dir", "lake_dir", "model_dir"),
        ("--threshold", "--every"),
    ),
    "watch-risk-changes": (
        _watch_risk_changes,
        ("inbox_dir", "lake_dir"),
        ("--every",),
    ),
    "watch-daily-risk": (_watch_daily_risk, ("inbox_dir", "lake_dir"), ("--every",)),
    "query": (_query, ("query", "data_dir"), ("--lake", "--save-to")),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser("goingconcern", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*required, *optional):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(f"goingconcern {args.job}"), args)
