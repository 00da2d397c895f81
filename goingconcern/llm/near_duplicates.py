"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Exact duplicates collapse into one *node*, so they count once toward document frequencies.
2. Each shard of nodes emits its shingle counts and receives the exact document frequency of every
   shingle that occurs in more than one node.
3. Nodes with too little shared weight to reach the threshold are pruned. The rest get a MinHash
   signature, whose bands assign them to LSH buckets.
4. Each bucket member is verified against the bucket's smallest node, its *hub*. This links most
   of a cluster in linear time.
5. Members still outside their hub's cluster are compared with one block of the other members,
   which is also linear. Any that remain are compared with all blocks, in tiles of bounded size.
   No link is lost however large a bucket is, and no task ever enumerates all of its pairs.

Every join on a digest, band, hub or cluster salts its hot keys to handle skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from goingconcern.llm import frames
from goingconcern.llm import weighted_minhash as minhash
from goingconcern.llm.arrays import segment_offsets, lookup_sorted, find_runs
from goingconcern.llm.components import connected_components
from goingconcern.llm.exchange import Exchange, choose_group_count
from goingconcern.llm.hot_keys import HotKeys, estimate_key_bytes
from goingconcern.session import distribute_package

_SHARD_BYTES = 6 << 20
_SHINGLE_COUNTS_SCHEMA = "shingle array<long>, holders array<long>"
_SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "total": pa.float64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float32()),
        "bands": pa.list_(pa.int64()),
    }
)
# An int64 shingle hash plus its float32 weight.
_SHINGLE_BYTES = 12
_EDGES_SCHEMA = "node long, root long"
# Number of candidates verified in the first batch; later batches grow geometrically.
_INITIAL_ATTEMPTS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria. The default banding misses 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5

    @property
    def samples(self) -> int:
        return self.bands * self.rows_per_band


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return each row's id, the smallest id in its near-duplicate cluster, and whether it is kept.

    The output columns are ``id_col``, ``class_id`` and ``is_kept``; other input columns are ignored.
    Words are split on whitespace and lowercased. A text shorter than one shingle only matches texts
    with the same words. Null, empty and blank texts are duplicates of each other. Each cluster keeps
    the document with the smallest id; ties go to the smallest digest, and null ids sort last.
    Rows with the same id and text get the same result.
    """
    clusters = _cluster_duplicates(docs, config, id_col, text_col, tile_shingles)
    keyed_docs = docs.select(
        _text_digest(docs, text_col).alias("digest"),
        _id_sort_key(docs, id_col).alias("rank"),
    )
    members = HotKeys.of(clusters, "digest").join(keyed_docs, clusters, "rank")
    return members.select(
        F.nullif("rank", F.lit(frames.MAX_ID)).alias(id_col),
        F.nullif("first_id", F.lit(frames.MAX_ID)).alias("class_id"),
        (F.col("is_first") & (F.col("rank") == F.col("first_id"))).alias("is_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, with its columns unchanged."""
    clusters = _cluster_duplicates(docs, config, id_col, text_col, tile_shingles)
    representatives = clusters.where("is_first").select(
        "digest", F.col("first_id").alias("rank")
    )
    keyed_docs = docs.select(
        _text_digest(docs, text_col).alias("digest"),
        _id_sort_key(docs, id_col).alias("rank"),
        F.struct("*").alias("row"),
    )
    join_keys = ["digest", "rank"]
    return (
        keyed_docs.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _text_digest(docs: DataFrame, text_col: str) -> Column:
    text = F.btrim(frames.text_column(docs, text_col), F.lit(" \t\n\v\f\r"))
    return F.unhex(F.sha2(text, 256))


def _id_sort_key(docs: DataFrame, id_col: str) -> Column:
    return F.coalesce(frames.id_column(docs, id_col), F.lit(frames.MAX_ID))


def _cluster_duplicates(
    docs: DataFrame,
    config: SimilarityConfig,
    id_col: str,
    text_col: str,
    tile_shingles: int,
) -> DataFrame:
    """Return each ``digest`` with its ``load`` and its cluster's ``first_id``.

    ``is_first`` marks the digest that represents the cluster.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    texts = docs.select(
        _text_digest(docs, text_col).alias("digest"),
        _id_sort_key(docs, id_col).alias("rank"),
        frames.text_column(docs, text_col).alias("text"),
    )
    distinct_texts = texts.groupBy("digest").agg(
        F.min("rank").alias("rank"), F.min("text").alias("text"), estimate_key_bytes()
    )
    node_cols = {
        "node": F.monotonically_increasing_id(),
        "size": F.octet_length("text"),
    }
    with frames.working_tables(spark) as store:
        nodes = store(distinct_texts.withColumns(node_cols))
        signatures = store(_build_signatures(nodes, config, store))
        roots = _link_near_duplicates(
            signatures, config.threshold, tile_shingles, store
        )
        members = nodes.join(roots, "node", "left").select(
            "digest", "load", "rank", F.coalesce("root", "node").alias("root")
        )
        first_member = F.min(F.struct("rank", "digest")).alias("first")
        representatives = store(
            members.groupBy("root").agg(first_member, estimate_key_bytes())
        )
        clusters = HotKeys.of(representatives, "root").join(
            members, representatives.drop("load"), "digest"
        )
        return frames.materialize(
            clusters.select(
                "digest",
                "load",
                F.col("first.rank").alias("first_id"),
                (F.col("first.digest") == F.col("digest")).alias("is_first"),
            )
        )


def _build_signatures(
    nodes: DataFrame, config: SimilarityConfig, store: frames.Store
) -> DataFrame:
    """Return the shared shingles and LSH band keys of each node that could have a near duplicate."""
    num_nodes, total_bytes = nodes.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    num_groups = choose_group_count(nodes.sparkSession, total_bytes, _SHARD_BYTES)
    shingle_exchange = Exchange.to(
        num_groups, f"{_SHINGLE_COUNTS_SCHEMA}, shard array<long>"
    )
    shard_exchange = Exchange.to(num_groups, _SHINGLE_COUNTS_SCHEMA)
    # Node ids follow storage order, so each shard is read as a contiguous range.
    shard = F.expr(f"node div {num_nodes // num_groups + 1}").alias("shard")
    sharded = nodes.select(shard, "node", "text")

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in zip(
                *find_runs(batch["shard"].to_numpy()), strict=True
            ):
                yield _emit_shingle_counts(
                    batch.slice(start, length), config, shingle_exchange
                )

    def aggregate_counts(counts: pa.Table) -> pa.Table:
        return _aggregate_shingle_counts(counts, shard_exchange)

    def compute_signatures(texts: pa.Table, counts: pa.Table) -> pa.Table:
        return _compute_shard_signatures(texts, counts, num_nodes, config)

    partial_counts = shingle_exchange.grouped(
        sharded.mapInArrow(emit_counts, shingle_exchange.schema)
    )
    shared_counts = shard_exchange.relayed(
        partial_counts.applyInArrow(aggregate_counts, shard_exchange.schema)
    )
    counts_by_shard = (
        store(shared_counts).withColumnRenamed("group", "shard").groupBy("shard")
    )
    return (
        sharded.groupBy("shard")
        .cogroup(counts_by_shard)
        .applyInArrow(compute_signatures, from_arrow_schema(_SETS_SCHEMA))
    )


def _emit_shingle_counts(
    shard: pa.RecordBatch, config: SimilarityConfig, exchange: Exchange
) -> pa.RecordBatch:
    doc_shingles = minhash.count_shingles(
        pc.utf8_lower(shard["text"]), config.shingle_words
    )
    shingles, doc_freqs = np.unique(
        np.concatenate([hashes for hashes, _ in doc_shingles]), return_counts=True
    )
    shard_ids = np.full(len(shingles), shard["shard"][0].as_py())
    return exchange.pack(
        shingles % exchange.groups, shingle=shingles, holders=doc_freqs, shard=shard_ids
    )


def _aggregate_shingle_counts(partial_counts: pa.Table, exchange: Exchange) -> pa.Table:
    """Sum the partial counts and send each shard the document frequencies of its shared shingles."""
    shard_ids, shingles, counts = frames.unpack(
        partial_counts, "shard", "shingle", "holders"
    )
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    doc_freqs = np.repeat(np.add.reduceat(counts[order], starts), lengths)
    shared_idx = order[doc_freqs > 1]
    batch = exchange.pack(
        shard_ids[shared_idx],
        shingle=shingles[shared_idx],
        holders=doc_freqs[doc_freqs > 1],
    )
    return pa.table(batch)


def _compute_shard_signatures(
    texts: pa.Table, counts: pa.Table, num_nodes: int, config: SimilarityConfig
) -> pa.Table:
    shared_shingles, doc_freqs = frames.unpack(counts, "shingle", "holders")
    shared_shingles, indices = np.unique(shared_shingles, return_index=True)
    shared_idf = minhash.inverse_document_frequency(doc_freqs[indices], num_nodes)
    lowercased = pc.utf8_lower(texts["text"].combine_chunks())
    doc_shingles = minhash.count_shingles(lowercased, config.shingle_words)
    rows = []
    for node, (shingles, term_freqs) in zip(
        texts["node"].to_pylist(), doc_shingles, strict=True
    ):
        is_shared, indices = lookup_sorted(shared_shingles, shingles)
        if not len(indices):
            continue
        idf = np.full(len(shingles), minhash.inverse_document_frequency(1, num_nodes))
        idf[is_shared] = shared_idf[indices]
        weights = (term_freqs * idf).astype(np.float32)
        total_weight = weights.sum(dtype=np.float64)
        if weights[is_shared].sum(dtype=np.float64) / total_weight >= config.threshold:
            signature = minhash.compute_signature(shingles, weights, config.samples)
            band_keys = minhash.compute_band_keys(signature, config.bands)
            rows.append(
                (
                    node,
                    len(indices),
                    total_weight,
                    shingles[is_shared],
                    weights[is_shared],
                    band_keys,
                )
            )
    return frames.to_arrow_table(rows, _SETS_SCHEMA)


def _link_near_duplicates(
    signatures: DataFrame, threshold: float, tile_shingles: int, store: frames.Store
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_verify_pairs(batch, threshold) for batch in batches)

    bucket_entries = signatures.select("node", "size", F.explode("bands").alias("band"))
    node_bounds = F.min("node").alias("hub"), F.max("node").alias("last")
    hubs = store(
        bucket_entries.groupBy("band")
        .agg(*node_bounds, estimate_key_bytes())
        .where("hub < last")
        .drop("last")
    )
    hub_members = HotKeys.of(hubs, "band").join(bucket_entries, hubs, "node")
    hub_members = store(hub_members.select("node", "size", "hub").distinct())
    hub_loads = hub_members.groupBy("hub").agg(
        estimate_key_bytes(F.col("size") * _SHINGLE_BYTES)
    )
    hot_hubs = HotKeys.of(hub_loads, "hub")
    weighted_sets = signatures.select(
        "node", F.struct("total", "shingles", "weights").alias("own")
    )
    candidates = (
        hub_members.where("node != hub").drop("size").join(weighted_sets, "node")
    )
    pairs = hot_hubs.join(candidates, weighted_sets.toDF("hub", "other"), "node")
    roots = connected_components(pairs.mapInArrow(verify_pairs, _EDGES_SCHEMA), store)
    arenas = _Arenas.of(hub_members, hot_hubs, roots, tile_shingles, store)
    if not arenas.sizes.where("blocks > 1").isEmpty():
        same_block_edges = arenas.search(signatures, threshold, exhaustive=False)
        roots = connected_components(roots.unionByName(same_block_edges), store)
        arenas = _Arenas.of(hub_members, hot_hubs, roots, tile_shingles, store)
    remaining_edges = arenas.search(signatures, threshold, exhaustive=True)
    return connected_components(roots.unionByName(remaining_edges), store)


@dataclass(frozen=True)
class _Arenas:
    """Candidate groups: each ``arena`` merges the LSH buckets whose hubs are in the same cluster.

    Members outside that cluster are *unmatched*. For each arena with unmatched members, ``sizes``
    holds the block counts for all ``members`` (``blocks``) and unmatched ones (``stray_blocks``).
    """

    members: DataFrame
    sizes: DataFrame

    @classmethod
    def of(
        cls,
        hub_members: DataFrame,
        hot_hubs: HotKeys,
        roots: DataFrame,
        block_size: int,
        store: frames.Store,
    ) -> "_Arenas":
        members = store(
            hot_hubs.join(hub_members, roots.toDF("hub", "arena"), "node", "left")
            .select("node", "size", F.coalesce("arena", "hub").alias("arena"))
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .distinct()
        )
        sizes = members.groupBy("arena").agg(
            F.expr(f"ceil(sum(size) / {block_size}) AS blocks"),
            F.expr(
                f"ceil(sum(size) FILTER (WHERE root != arena) / {block_size}) AS stray_blocks"
            ),
            estimate_key_bytes(),
        )
        return cls(members, store(sizes.where("stray_blocks > 0")))

    def search(
        self, signatures: DataFrame, threshold: float, exhaustive: bool
    ) -> DataFrame:
        """Return the edges found by comparing unmatched members with the rest of their arena.

        Each unmatched member probes every block if ``exhaustive``, and only its own otherwise.
        """

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, threshold)

        def build_tiles(rows: Column, columns: Column, is_probe: bool) -> Column:
            def build_tile(row: Column, column: Column) -> Column:
                return F.struct(
                    row.alias("row"),
                    column.alias("column"),
                    F.lit(is_probe).alias("asks"),
                )

            return F.flatten(
                F.transform(
                    rows, lambda r: F.transform(columns, partial(build_tile, r))
                )
            )

        def assign_block(block_count: Column) -> Column:
            return F.array(F.pmod(F.xxhash64("node"), block_count))

        def get_target_blocks(block_count: Column) -> Column:
            return (
                F.sequence(F.lit(0), block_count - 1)
                if exhaustive
                else assign_block(block_count)
            )

        num_blocks = F.col("blocks")
        num_probe_blocks = F.col("stray_blocks") if exhaustive else num_blocks
        member_tiles = build_tiles(
            get_target_blocks(num_probe_blocks),
            assign_block(num_blocks),
            is_probe=False,
        )
        combined_tiles = F.concat(
            member_tiles,
            build_tiles(
                assign_block(num_probe_blocks),
                get_target_blocks(num_blocks),
                is_probe=True,
            ),
        )
        assigned_tiles = F.when(
            F.col("root") != F.col("arena"), combined_tiles
        ).otherwise(member_tiles)
        return (
            HotKeys.of(self.sizes, "arena")
            .join(self.members, self.sizes, "node")
            .join(signatures, "node")
            .select(
                "arena",
                "root",
                "total",
                "shingles",
                "weights",
                "bands",
                F.inline(assigned_tiles),
            )
            .groupBy("arena", "row", "column")
            .applyInArrow(search_tile, _EDGES_SCHEMA)
        )


def _to_weighted_sets(table: pa.Table) -> minhash.WeightedSets:
    offsets = segment_offsets(pc.list_value_length(table["shingles"]).to_numpy())
    shingles, weights = frames.unpack(table, "shingles", "weights")
    return minhash.WeightedSets(shingles, weights, offsets, table["total"].to_numpy())


def _verify_pairs(pairs: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    both_sides = pa.concat_arrays([pairs["own"], pairs["other"]])
    sets = _to_weighted_sets(pa.Table.from_struct_array(both_sides))
    num_pairs = len(pairs)
    overlaps = np.array(
        [sets.overlaps(row, np.array([num_pairs + row]))[0] for row in range(num_pairs)]
    )
    is_match = (
        minhash.weighted_jaccard(
            overlaps, sets.totals[:num_pairs], sets.totals[num_pairs:]
        )
        >= threshold
    )
    return pa.record_batch({"node": pairs["node"], "root": pairs["hub"]}).filter(
        is_match
    )


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges to connect each probe row to the near duplicates in its LSH buckets."""
    sets = _to_weighted_sets(tile)
    (bands,) = frames.unpack(tile, "bands")
    bands = bands.reshape(len(tile), -1)
    is_probe = tile["asks"].to_numpy()
    shared_weights = np.add.reduceat(sets.weights, sets.bounds[:-1], dtype=np.float64)
    roots, edges = tile["root"].to_numpy().copy(), []
    for probe in np.flatnonzero(is_probe):
        total_weight = sets.totals[probe]
        upper_bounds = minhash.weighted_jaccard(
            np.minimum(shared_weights, shared_weights[probe]), total_weight, sets.totals
        )
        candidates = np.flatnonzero(
            ~is_probe & (roots != roots[probe]) & (upper_bounds >= threshold)
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        batch_size = _INITIAL_ATTEMPTS
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            similarities = minhash.weighted_jaccard(
                sets.overlaps(probe, batch), total_weight, sets.totals[batch]
            )
            for matched_root in np.unique(roots[batch[similarities >= threshold]]):
                edges.append((matched_root, roots[probe]))
                roots[roots == matched_root] = roots[probe]
            candidates = candidates[roots[candidates] != roots[probe]]
            batch_size = 4 * batch_size
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": src, "root": dst})
