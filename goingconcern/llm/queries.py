"""Queries that run each corpus operator on its full table. Each takes ``(spark, data_dir)``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.llm.capture_index import index_captures
from goingconcern.llm.decontamination import find_leaks
from goingconcern.llm.near_duplicates import find_near_duplicates
from goingconcern.llm.neighbours import nearest_neighbours
from goingconcern.llm.packing import pack_sequences
from goingconcern.llm.quality import fit_quality_model
from goingconcern.llm.suffix_arrays import remove_repeated_bytes
from goingconcern.llm.suffix_trees import remove_repeated_words
from goingconcern.llm.token_counts import count_tokens
from goingconcern.llm.token_files import read_token_files, write_token_files
from goingconcern.llm.warc import write_archives
from goingconcern.session import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_TOKEN_LIMIT = 512
_END_ID = 2
_QUERY_ID_INTERVAL = 20
_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from its Parquet file in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back with their positions in the merged index."""
    output_dir = new_scratch_folder(spark)
    write_archives(table(spark, data_dir, "pages"), output_dir)
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_captures(spark, output_dir).select(
        *record_cols, "url_key", "part", "position"
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % _QUERY_ID_INTERVAL == 0), vectors, k=20
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and BPE tokens, and flag documents over 512 tokens."""
    token_counts = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > _TOKEN_LIMIT).alias("over_limit"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences of 512 to 8,192 tokens."""
    return pack_sequences(document_token_counts(spark, data_dir))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_words(table(spark, data_dir, "documents"), window=20)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return find_near_duplicates(table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in earlier documents; return counts and a digest of what remains."""
    deduplicated = remove_repeated_bytes(table(spark, data_dir, "documents"), window=50)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark)
    docs = table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER), _END_ID, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the item with the highest overlap."""
    leaks = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        *(
            top_leak[name].alias(name)
            for name in ("item_id", "question_overlap", "answer_overlap")
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = model.score(docs, threshold=0.3)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
