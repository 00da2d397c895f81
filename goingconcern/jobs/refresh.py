"""Upsert each ingested run into the labelled warehouse table and score its profiles.

Every step writes under its run's label and reads only data stored under that label. A job can
therefore be interrupted at any point, and the next one first completes the pending runs in order.
"""

from collections.abc import Callable
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_flag, parse_doubles
from goingconcern.functions.risk import recommendation_columns
from goingconcern.jobs.ingest import ingest_folder, ingest_log_table, raw_records_table
from goingconcern.jobs.upsert import get_changed_companies, record_bankruptcies
from goingconcern.learning.features import TrainingSet, count_classes
from goingconcern.learning.models import Classifier, score_profiles
from goingconcern.learning.store import ModelStore
from goingconcern.operators.companies import VERSION_COLUMNS, union_company_sources
from goingconcern.schema import FEED_COLUMNS, RATIOS
from goingconcern.session import checkpoint
from goingconcern.sources.bookmark import run_label
from goingconcern.sources.landing import ARRIVAL_ORDER
from goingconcern.sources.tables import AppendTable, KeyedTable, Lake

_FEEDS = ("financials", "ratios", "bankruptcies")
_PROFILE_COLUMNS = ("file_id", "file_path", "line_no", "company_id", "company")


def companies_table(lake: Lake) -> KeyedTable:
    """Return the labelled table that ``run_cycle`` maintains and trains on."""
    return lake.keyed("warehouse", "refreshed_companies", ["company_id"])


def recommendations_table(lake: Lake) -> AppendTable:
    """Return the recommendations table: one row per profile record, scored by its ingest run."""
    return lake.log("warehouse", "verdicts")


def run_refresh(
    landing_dir: str, lake: Lake, target: KeyedTable, manifest: DataFrame | None = None
) -> None:
    """Ingest all pending files and upsert the affected companies.

    The target holds each company's ratios as doubles and its label. ``inserted_run`` is the run
    that created the row, and ``changed_run`` is the last run that changed one of those values.
    """
    for run_no in _unfinished(ingest_folder(landing_dir, lake, manifest), target.has):
        _upsert_run(lake, target, run_no)


def run_cycle(landing_dir: str, lake: Lake, manifest: DataFrame | None = None) -> None:
    """Ingest all pending files, refresh the warehouse, retrain, and score each new profile once.

    Until the known companies include both classes, profiles get no probability or recommendation.
    """
    companies = companies_table(lake)
    recommendations = recommendations_table(lake)
    for run_no in _unfinished(
        ingest_folder(landing_dir, lake, manifest), recommendations.has
    ):
        _upsert_run(lake, companies, run_no)
        recommendations.create_and_append(
            _score_run(lake, companies, run_no), run_label(run_no)
        )


def _unfinished(last_run: int, is_done: Callable[[str], bool]) -> list[int]:
    return sorted(
        takewhile(lambda run_no: not is_done(run_label(run_no)), range(last_run, 0, -1))
    )


def _upsert_run(lake: Lake, target: KeyedTable, run_no: int) -> None:
    label = run_label(run_no)
    if target.has(label):
        return
    records = {feed: raw_records_table(lake, feed).read_load(label) for feed in _FEEDS}
    lake.log("quarantine", "records_without_id").create_and_append(
        _get_records_without_id(records), label
    )
    source_rows = union_company_sources(
        records["financials"], records["ratios"], order=ARRIVAL_ORDER
    )
    source_rows = source_rows.select(
        "company_id", *parse_doubles(RATIOS), *VERSION_COLUMNS
    )
    bankruptcies_table = KeyedTable(
        lake.spark, (target.versions.root / "_failures").path, ["company_id"]
    )
    filings = records["bankruptcies"].withColumn("bankrupt", parse_flag("bankrupt"))
    changed = get_changed_companies(
        source_rows,
        target,
        record_bankruptcies(filings, source_rows, bankruptcies_table, label),
    )
    inserted_run = changed_run = F.lit(run_no)
    if target.exists():
        unchanged_sql = " AND ".join(
            f"{name} <=> stored.{name}" for name in (*RATIOS, "bankrupt")
        )
        inserted_run = F.coalesce("stored.inserted_run", inserted_run)
        changed_run = F.when(
            F.expr(unchanged_sql), F.col("stored.changed_run")
        ).otherwise(changed_run)
    audit_columns = {"inserted_run": inserted_run, "changed_run": changed_run}
    target.upsert(changed.withColumns(audit_columns).drop("stored"), label)


def _get_records_without_id(records: dict[str, DataFrame]) -> DataFrame:
    def select_missing_ids(feed: str) -> DataFrame:
        record = F.to_json(F.struct(*FEED_COLUMNS[feed])).alias("record")
        missing_id_rows = records[feed].filter(F.isnull(FEED_COLUMNS[feed][0]))
        return missing_id_rows.select(F.lit(feed).alias("feed"), *ARRIVAL_ORDER, record)

    return reduce(DataFrame.union, map(select_missing_ids, records))


def _score_run(lake: Lake, companies: KeyedTable, run_no: int) -> DataFrame:
    label = run_label(run_no)
    labelled = companies.read(label).select("company_id", *RATIOS, "bankrupt")
    total_count, bankrupt_count = count_classes(labelled)
    store = ModelStore(lake.spark, lake.path("models", "scheduled"))
    if (
        0 < bankrupt_count < total_count
        and not store.has(label)
        and not ingest_log_table(lake).read_load(label).isEmpty()
    ):
        store.save_model(Classifier.fit(TrainingSet.of(checkpoint(labelled))), label)

    profiles = raw_records_table(lake, "profiles").read_load(label)
    if store.has(label):
        scored = score_profiles(
            store.load(label=label).model(), profiles, _PROFILE_COLUMNS
        )
    else:
        scored = profiles.withColumn("probability", F.lit(None).cast("double"))
    return scored.select(
        *_PROFILE_COLUMNS,
        F.lit(run_no).alias("run_no"),
        F.lit(total_count).cast("bigint").alias("known_companies"),
        F.lit(bankrupt_count).cast("bigint").alias("bankrupt_companies"),
        "probability",
        *recommendation_columns(F.col("probability")),
    )
