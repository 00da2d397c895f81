"""Warehouse targets with atomic loads."""

import uuid
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from goingconcern.session import create_local_df
from goingconcern.sources.tables import AppendTable, align_to_schema


class JdbcTable:
    """A table in an external database; ``options`` are Spark JDBC data source options.

    Spark commits each partition separately, so a load first writes a staging table in parallel,
    validates its row count, and then inserts the rows into the target in one statement. The same
    transaction records the load's label in ``<table>_loads``, making retries idempotent.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = dict(options)
        self.table = self.options.pop("dbtable")
        self._loads = f"{self.table}_loads"

    def create_if_absent(self, schema: StructType) -> "JdbcTable":
        """Create the table with the database's native types if it does not exist."""
        self._write(
            create_local_df(self.spark, [], schema.toNullable().toDDL()),
            self.table,
            "ignore",
        )
        self._write(
            create_local_df(self.spark, [], "load_id bigint"), self._loads, "ignore"
        )
        return self

    def has(self, label: str | None) -> bool:
        """Return whether a load with this label has been committed."""
        if label is None:
            return False
        loads_df = self.spark.read.load(
            format="jdbc", dbtable=self._loads, **self.options
        )
        return not loads_df.filter(f"load_id = {_load_id(label)}").isEmpty()

    def row_count(self) -> int:
        """Return the table's row count, computed in the database."""
        return self._count(self.table)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows, matching columns by name. They are read twice, so materialise first."""
        if self.has(label):
            return
        rows = align_to_schema(rows, self.read().schema)
        staging_table = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        self._write(rows.limit(0), staging_table, "errorifexists")
        try:
            self._write(rows, staging_table, "append")
            source_count = rows.count()
            staged_count = self._count(staging_table)
            if staged_count != source_count:
                raise RuntimeError(
                    f"Sent {source_count} rows, but {staging_table} holds {staged_count}"
                )
            load_log_statements = (
                [f"INSERT INTO {self._loads} VALUES ({_load_id(label)})"]
                if label
                else []
            )
            self._execute(
                f"INSERT INTO {self.table} SELECT * FROM {staging_table}",
                *load_log_statements,
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table, using a single connection unless ``partitionColumn`` is set."""
        return self.spark.read.load(format="jdbc", dbtable=self.table, **self.options)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        rows.write.save(format="jdbc", mode=mode, dbtable=table, **self.options)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        )

    def _execute(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _count(self, table: str) -> int:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT count(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)


def _load_id(label: str) -> int:
    """Hash a label to an integer ID, which every database can store and compare."""
    return uuid.uuid5(uuid.NAMESPACE_OID, label).int >> 65


def open_target(
    spark: SparkSession, target_format: str, options: Mapping[str, str]
) -> AppendTable | JdbcTable:
    """Open the target table for a load.

    The ``jdbc`` format requires the ``url`` and ``dbtable`` options. Any other value is a file
    format, such as ``parquet`` or ``orc``, which requires ``path`` and accepts a catalog ``name``.
    """
    missing_options = (
        {"url", "dbtable"} if target_format == "jdbc" else {"path"}
    ) - set(options)
    if missing_options:
        raise ValueError(
            f"A {target_format} target needs the options {sorted(missing_options)}"
        )
    if target_format == "jdbc":
        return JdbcTable(spark, options)
    file_options = dict(options)
    return AppendTable(
        spark,
        file_options.pop("path"),
        file_options.pop("name", None),
        target_format,
        file_options,
    )
