"""A file-based SQL catalog that persists tables across sessions without a metastore."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.names import quoted
from goingconcern.operators.companies import (
    merge_company_sources,
    union_company_sources,
    cast_features,
)
from goingconcern.operators.latest import get_latest_per_key
from goingconcern.operators.mapping import UNIFIED_MAPPING, apply_mapping
from goingconcern.session import checkpoint, run_concurrently
from goingconcern.sources.folders import Folder
from goingconcern.sources.tables import SnapshotTable


@dataclass(frozen=True)
class SqlCatalog:
    """A catalog that stores each published table in its own subfolder."""

    spark: SparkSession
    folder: str

    def publish_companies(
        self, financials_df: DataFrame, ratios_df: DataFrame, filings_df: DataFrame
    ) -> None:
        """Publish each company's current row to ``unified``, ``features`` and ``labels``."""
        current_df = checkpoint(
            merge_company_sources(
                union_company_sources(financials_df, ratios_df), filings_df
            )
        )
        tables = {
            "unified": apply_mapping(current_df, UNIFIED_MAPPING),
            "features": cast_features(current_df).drop("bankrupt"),
            "labels": current_df.select("company_id", "bankrupt"),
        }
        write_tasks = (
            partial(self._table(name).replace, df) for name, df in tables.items()
        )
        run_concurrently(self.spark, write_tasks)

    def publish_scores(self, recommendations_df: DataFrame) -> None:
        """Publish recommendations from the endpoint log or the scoring job as ``scored``.

        Drops rows with a null id or probability and keeps the highest-probability row per company.
        """
        valid_df = recommendations_df.filter(
            F.isnotnull("company_id") & F.isnotnull("probability")
        )
        scored_df = valid_df.select(
            "company_id", "probability", "risk", "recommendation"
        )
        self._table("scored").replace(
            get_latest_per_key(scored_df, ["company_id"], ["probability"])
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the latest committed version of each published table."""
        for name in Folder(self.spark, self.folder).names("*"):
            if self._table(name).exists():
                self._table(name).read().createOrReplaceTempView(quoted(name))
        return self.spark.sql(statement)

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, (Folder(self.spark, self.folder) / name).path)
