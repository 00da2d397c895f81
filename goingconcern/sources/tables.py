"""File-based tables with atomic overwrite, append and upsert.

A write may carry a label, such as a run or batch number, that acts as an idempotency key. Writing
an already committed label is a no-op, so jobs can safely retry their last step after an
interruption. A table with a ``name`` is also registered in the Spark catalog for SQL access.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goingconcern.functions.names import quoted
from goingconcern.operators.latest import get_latest_per_key
from goingconcern.sources.folders import Folder, Version, VersionStore, escape_glob

_METADATA_FILE = "_about.json"
_CUMULATIVE_ROW_COUNTS = "_rows_so_far"
_DEFAULT_LABEL = "write"


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match the schema. Raise ValueError if column names or types differ."""
    actual = sorted(
        (field.name.lower(), field.dataType.simpleString()) for field in rows.schema
    )
    expected = sorted(
        (field.name.lower(), field.dataType.simpleString()) for field in schema
    )
    if actual != expected:
        raise ValueError(
            "The batch's columns differ from the table's: "
            f"missing {[column for column in expected if column not in actual]}, "
            f"unexpected {[c for c in actual if c not in expected or actual.count(c) > 1]}"
        )
    return rows.selectExpr(*(f"{name} AS {name}" for name in map(quoted, schema.names)))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class _Table:
    """Base class for tables stored as a folder of versions, each with data files and a schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.file_format = file_format
        self.options = dict(options or {})
        self.versions = VersionStore(Folder(spark, path))

    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.versions.has()

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and self.versions.has(label)

    def _write(
        self,
        rows: DataFrame,
        version: Version,
        partition_by: Sequence[str] = (),
        **metadata,
    ) -> None:
        writer = rows.write.format(self.file_format).options(**self.options)
        writer.save(version.folder.path, partitionBy=list(partition_by) or None)
        version.folder.write_json(
            _METADATA_FILE, {"schema": rows.schema.jsonValue(), **metadata}
        )

    def _schema(self, version: Version) -> StructType:
        return StructType.fromJson(
            version.folder.read_json(_METADATA_FILE)["schema"]
        ).toNullable()

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        schema = self._schema(versions[0] if versions else self.versions.latest())
        reader = self.spark.read.format(self.file_format).options(**self.options)
        paths = [escape_glob(version.folder.path) for version in versions]
        return reader.schema(schema).load(paths)

    def _in_sql(self, version: Version) -> str:
        return f"{self.file_format}.{quoted(escape_glob(version.folder.qualified()))}"


class SnapshotTable(_Table):
    """A table that is fully overwritten by each write."""

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the snapshot stored under the label."""
        if not self.has(label):
            with self.versions.new(label or _DEFAULT_LABEL) as version:
                self._write(rows, version, partition_by)
        if self.name:
            source_sql = self._in_sql(self.versions.latest())
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {source_sql}"
            )
        return self.read(label)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the latest committed snapshot, or the one with the given label."""
        return self._read([self.versions.latest(label)])


class AppendTable(_Table):
    """An append-only table with a fixed schema.

    Each load is registered in the catalog as a partition on the extra column ``load_no``, so SQL
    readers never see a partial load.
    """

    def create_if_absent(self, schema: StructType) -> "AppendTable":
        """Create the table with the given schema if it does not exist."""
        if not self.exists():
            with self.versions.new("create") as version:
                version.folder.write_json(
                    _METADATA_FILE, {"schema": schema.jsonValue(), "appended": True}
                )
        if self.name:
            columns_ddl = self._schema(self.versions.latest()).toDDL()
            options = {**self.options, "path": self.versions.root.qualified()}
            options_sql = ", ".join(
                f"{_sql_string_literal(k)} {_sql_string_literal(v)}"
                for k, v in options.items()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, load_no int) "
                f"USING {self.file_format} OPTIONS ({options_sql}) PARTITIONED BY (load_no)"
            )
        return self

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows, matching columns by name. Existing files are never modified."""
        if not self.has(label):
            aligned_df = align_to_schema(rows, self._schema(self.versions.latest()))
            with self.versions.new(label or _DEFAULT_LABEL) as version:
                self._write(aligned_df, version, appended=True)
        if self.name:
            self._add_new_partitions()

    def create_and_append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows, first creating the table from their schema if it does not exist."""
        self.create_if_absent(rows.schema).append(rows, label)

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self._read(self.versions.all_committed())

    def read_load(self, label: str) -> DataFrame:
        """Read the rows appended under the given label."""
        return self._read([self.versions.latest(label)])

    def row_count(self) -> int:
        """Return the total row count, scanning only the loads added since the last call."""
        cached_count, uncounted_loads = 0, []
        for load in self.versions.committed():
            if (
                count_store := VersionStore(load.folder / _CUMULATIVE_ROW_COUNTS)
            ).has():
                cached_count = int(count_store.latest().label)
                break
            uncounted_loads.append(load)
        if not uncounted_loads:
            return cached_count
        total = cached_count + self._read(uncounted_loads).count()
        with VersionStore(uncounted_loads[0].folder / _CUMULATIVE_ROW_COUNTS).new(
            str(total)
        ):
            return total

    def _add_new_partitions(self) -> None:
        """Register loads missing from the catalog, including any left by an interrupted run."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        (max_load_no,) = partitions_df.selectExpr(
            "max(int(substring_index(partition, '=', -1)))"
        ).first()
        partition_specs = " ".join(
            f"PARTITION (load_no = {load.number}) LOCATION {_sql_string_literal(load.folder.qualified())}"
            for load in takewhile(
                lambda v: v.number > (max_load_no or 0), self.versions.committed()
            )
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )


class KeyedTable(_Table):
    """A table with one current row per non-null key, stored in hash buckets sorted by key.

    An upsert adds a *layer* of delta files to each affected bucket and compacts buckets with too
    many layers. A lookup scans only the buckets of the requested keys. ``buckets`` is the initial
    bucket count; the table is rehashed into more buckets whenever they grow too large.
    """

    MAX_LAYERS = 8
    MAX_BUCKET_BYTES = 1 << 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        name: str | None = None,
        buckets: int = 8,
    ):
        super().__init__(spark, path, name)
        self.keys = list(keys)
        self._first_buckets = buckets

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert rows, which must have unique keys. Create the table if it does not exist."""
        if not self.has(label):
            schema = rows.schema
            layers = [[] for _ in range(self._first_buckets)]
            if self.exists():
                schema, layers = self._state()
            with self.versions.new(label or _DEFAULT_LABEL) as version:
                layers = self._add_layer(align_to_schema(rows, schema), layers, version)
                metadata = {
                    "schema": schema.jsonValue(),
                    "keys": self.keys,
                    "layers": layers,
                }
                version.folder.write_json(_METADATA_FILE, metadata)
        if self.name:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {self._view_sql()}")

    def read(self, label: str | None = None) -> DataFrame:
        """Read the latest row per key, optionally as of the upsert with the given label."""
        schema, layers = self._state(label)
        base_df = self._scan(schema, (bucket_layers[:1] for bucket_layers in layers))
        if max(map(len, layers)) <= 1:
            return base_df.drop("_version")
        delta_df = self._scan(schema, (bucket_layers[1:] for bucket_layers in layers))
        query = self._current_sql("{stored}", "{changed}")
        return self.spark.sql(query, stored=base_df, changed=delta_df)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``."""
        schema, layers = self._state()
        keys_df = df.select(*self.keys)
        leading_key = F.col(self.keys[0])
        pruning_aggs = (
            F.collect_set(self._bucket(len(layers))),
            F.min(leading_key),
            F.max(leading_key),
        )
        bucket_ids, min_key, max_key = keys_df.agg(*pruning_aggs).first()
        layers = _filter_layers_by_bucket(layers, bucket_ids)
        candidates_df = self._scan(schema, layers).filter(
            leading_key.between(min_key, max_key)
        )
        matched_df = candidates_df.join(keys_df.distinct(), self.keys, "left_semi")
        if max(map(len, layers)) > 1:
            matched_df = get_latest_per_key(matched_df, self.keys, ["_version"])
        return matched_df.select(*map(quoted, schema.names))

    def _state(self, label: str | None = None) -> tuple[StructType, list[list[str]]]:
        """Return the schema and each bucket's layer folders, oldest first."""
        metadata = self.versions.latest(label).folder.read_json(_METADATA_FILE)
        return StructType.fromJson(metadata["schema"]).toNullable(), metadata["layers"]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)), buckets
        )

    def _add_layer(
        self, rows: DataFrame, layers: list[list[str]], version: Version
    ) -> list[list[str]]:
        def write_layer(
            df: DataFrame, name: str, target_layers: list[list[str]]
        ) -> float:
            """Write and register a layer, and return its mean bytes per non-empty bucket."""
            folder = version.folder / name
            metadata_columns = {
                "_version": F.lit(version.number),
                "_bucket": self._bucket(len(target_layers)),
            }
            bucketed_df = df.withColumns(metadata_columns).hint("rebalance", "_bucket")
            sorted_df = bucketed_df.sortWithinPartitions("_bucket", *self.keys)
            sorted_df.write.parquet(folder.path, partitionBy="_bucket")
            written_buckets = [
                int(bucket.partition("=")[2]) for bucket in folder.names("_bucket=*")
            ]
            for bucket in written_buckets:
                target_layers[bucket].append(f"{version.name}/{name}")
            return folder.size() / max(len(written_buckets), 1)

        def merge_layers(selected_layers: Iterable[list[str]]) -> DataFrame:
            return get_latest_per_key(
                self._scan(rows.schema, selected_layers), self.keys, ["_version"]
            )

        bucket_bytes = write_layer(rows, "changes", layers)
        if buckets_to_compact := [
            i
            for i, bucket_layers in enumerate(layers)
            if len(bucket_layers) > self.MAX_LAYERS
        ]:
            compacted_df = merge_layers(
                _filter_layers_by_bucket(layers, buckets_to_compact)
            )
            layers = [
                bucket_layers if len(bucket_layers) <= self.MAX_LAYERS else []
                for bucket_layers in layers
            ]
            bucket_bytes = write_layer(compacted_df, "merged", layers)
        if bucket_bytes > self.MAX_BUCKET_BYTES:
            snapshot_df = merge_layers(layers)
            growth_factor = 4 * bucket_bytes / self.MAX_BUCKET_BYTES
            layers = [[] for _ in range(math.ceil(growth_factor * len(layers)))]
            write_layer(snapshot_df, "spread", layers)
        return layers

    def _paths(self, layers: Iterable[list[str]]) -> list[str]:
        buckets_by_layer = defaultdict(list)
        for bucket, bucket_layers in enumerate(layers):
            for layer in bucket_layers:
                buckets_by_layer[layer].append(str(bucket))
        root = escape_glob(self.versions.root.qualified())
        return [
            f"{root}/{layer}/_bucket={{{','.join(bucket_ids)}}}"
            for layer, bucket_ids in buckets_by_layer.items()
        ]

    def _scan(self, schema: StructType, layers: Iterable[list[str]]) -> DataFrame:
        read_schema = StructType(list(schema.toNullable())).add("_version", "integer")
        return self.spark.read.schema(read_schema).parquet(*self._paths(layers))

    def _view_sql(self) -> str:
        schema, layers = self._state()
        null_columns = [
            f"cast(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        ]
        columns = ", ".join(map(quoted, [*schema.names, "_version"]))

        def build_union_sql(selected_layers: Iterable[list[str]]) -> str:
            scans = [
                f"SELECT {columns} FROM parquet.{quoted(path)}"
                for path in self._paths(selected_layers)
            ]
            empty_query = f"SELECT {', '.join(null_columns)}, 0 AS _version WHERE false"
            return f"({' UNION ALL '.join(scans) or empty_query})"

        base_sql = build_union_sql(bucket_layers[:1] for bucket_layers in layers)
        delta_sql = build_union_sql(bucket_layers[1:] for bucket_layers in layers)
        return self._current_sql(base_sql, delta_sql)

    def _current_sql(self, base_sql: str, delta_sql: str) -> str:
        keys = ", ".join(map(quoted, self.keys))
        join_condition = " AND ".join(
            f"stored.{key} = changes.{key}" for key in map(quoted, self.keys)
        )
        return f"""
            WITH changes AS (SELECT * FROM {delta_sql})
            SELECT * EXCEPT (_version) FROM {base_sql} stored ANTI JOIN changes ON {join_condition}
            UNION ALL
            SELECT * EXCEPT (_version, _age) FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _version DESC) AS _age
                FROM changes
            ) WHERE _age = 1
        """


def _filter_layers_by_bucket(
    layers: list[list[str]], buckets: Iterable[int]
) -> list[list[str]]:
    selected_buckets = set(buckets)
    return [
        bucket_layers if bucket in selected_buckets else []
        for bucket, bucket_layers in enumerate(layers)
    ]


def open_table(folder: Folder) -> SnapshotTable | AppendTable | KeyedTable | None:
    """Open a folder's Parquet table, inferring its type from metadata. Return None if absent."""
    if not VersionStore(folder).has():
        return None
    metadata = VersionStore(folder).latest().folder.read_json(_METADATA_FILE)
    if "keys" in metadata:
        return KeyedTable(folder.spark, folder.path, metadata["keys"])
    return (AppendTable if "appended" in metadata else SnapshotTable)(
        folder.spark, folder.path
    )


class Lake:
    """A data lake with datasets laid out as ``<root>/<zone>/<dataset>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, zone: str, dataset: str) -> str:
        """Return the path of the dataset's folder."""
        return f"{self.root}/{zone}/{dataset}"

    def snapshot(
        self, zone: str, dataset: str, name: str | None = None
    ) -> SnapshotTable:
        """Open the dataset as a table that is fully overwritten by each write."""
        return SnapshotTable(self.spark, self.path(zone, dataset), name)

    def log(self, zone: str, dataset: str, name: str | None = None) -> AppendTable:
        """Open the dataset as an append-only table."""
        return AppendTable(self.spark, self.path(zone, dataset), name)

    def keyed(
        self, zone: str, dataset: str, keys: Sequence[str], name: str | None = None
    ) -> KeyedTable:
        """Open the dataset as a table that is upserted by key."""
        return KeyedTable(self.spark, self.path(zone, dataset), keys, name)
