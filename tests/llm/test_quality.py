import numpy as np
import pytest
from pyspark.sql import functions as F

from goingconcern.llm import queries
from goingconcern.llm.quality import Training, fit_quality_model
from goingconcern.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    count_row_occurrences,
)

LABEL_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_SETTINGS = Training(bucket_bits=14, shard_documents=100, steps=500)


def make_document_text(doc_id):
    """Return synthetic prose for even IDs and deliberately garbled text for odd IDs."""
    text = generate_text(doc_id, 40)
    return text.upper().replace(" ", "!! ") if doc_id % 2 else text


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(200)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    rows += [rows[0], (2, None), (None, "no id")]
    labels += [labels[0], (4, 0), (6, None), (8, 7), (None, 1), (999, 1)]
    return documents(spark, rows, "target", "shard"), create_local_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, FAST_TRAINING_SETTINGS)


def test_classifies_unseen_texts(spark, model):
    scored_df = model.score(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1100)])
    )
    assert all(row.predicted == 1 - row.doc_id % 2 for row in scored_df.collect())


def test_model_is_independent_of_partitioning(examples, model):
    retrained_model = fit_quality_model(
        *(df.repartition(7) for df in examples), FAST_TRAINING_SETTINGS
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in reversed(EDGE_CASE_TEXTS)),
    ]
    scored_df = model.score(documents(spark, rows, "score", "other"))
    assert scored_df.columns == ["doc_id", "text", "other", "score", "predicted"]
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    assert len(scores) == len(EDGE_CASE_TEXTS) - 1
    assert all(0 <= score <= 1 for _, score in scores)


def test_scoring_does_not_truncate_long_text(spark, model):
    clean_text = generate_text(0, 20_000)
    scored_df = model.score(
        documents(
            spark,
            [(1, clean_text), (2, clean_text + " " + make_document_text(1) * 5000)],
        )
    )
    assert count_row_occurrences(scored_df, "doc_id", "predicted") == {
        (1, 1): 1,
        (2, 0): 1,
    }


def test_empty_tables(spark, no_documents):
    untrained_model = fit_quality_model(
        no_documents, create_local_df(spark, [], LABEL_SCHEMA), FAST_TRAINING_SETTINGS
    )
    assert not count_row_occurrences(untrained_model.score(no_documents))
    scored_df = untrained_model.score(documents(spark, [(1, "text")]), threshold=0.5)
    assert count_row_occurrences(scored_df, "score", "predicted") == {(0.5, 1): 1}


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = scored_df.join(queries.table(spark, medium_dir, "labels"), "doc_id")
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall = dict(labelled_df.groupBy("quality").agg(accuracy).collect())
    assert recall[1] >= 0.97 and recall[0] >= 0.85
