import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotally.llm import plans
from cotally.llm.pu_learning import non_negative_risk
from cotally.llm.quality import fit_quality_model, keep_good, with_quality_score
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_corrupted_text,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    positives = [generate_prose(rng, rng.randint(3, 40)) for _ in range(600)]
    corpus = (
        [generate_prose(rng, rng.randint(3, 40)) for _ in range(600)]
        + [generate_corrupted_text(rng) for _ in range(398)]
        + [None, ""]
    )
    return fit_quality_model(
        documents(spark, positives),
        with_conflicting_columns(documents(spark, corpus)),
        max_rows=500,
    )


def test_model_estimates_prior_and_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    unseen_df = documents(
        spark,
        [generate_prose(rng, 8) for _ in range(100)]
        + [generate_corrupted_text(rng) for _ in range(100)],
    )
    assert model.prior == pytest.approx(0.6, abs=0.03)
    assert collect_sorted_rows(keep_good(unseen_df, model).select("doc_id")) == [
        (doc_id,) for doc_id in range(100)
    ]
    assert "Exchange" not in get_executed_plan(keep_good(unseen_df, model))


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    clean_text = generate_prose(random.Random(3), 10)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, clean_text + " ### spam" * 200_000),
        (5, "😀\0"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA), "score")
    scores = [row.score for row in with_quality_score(docs_df, model).collect()]
    assert (
        scores[0] == scores[1] and scores[2] == scores[3] == scores[4] > 0.7 > scores[5]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert {row.score for row in keep_good(docs_df, model).collect()} == {"score"}
    assert with_quality_score(documents(spark, []), model).count() == 0


def test_model_without_positives_keeps_all_documents(spark):
    docs_df = documents(spark, ["a", None])
    assert (
        keep_good(docs_df, fit_quality_model(documents(spark, []), docs_df)).count()
        == 2
    )


def test_gradient_is_reversed_when_risk_is_negative():
    risk_gradient = non_negative_risk(prior=0.5)
    positive_scores = np.full(2, 0.9)
    assert np.sign(risk_gradient(positive_scores, np.full(2, 0.6))).tolist() == [
        -1,
        -1,
        1,
        1,
    ]
    assert np.sign(risk_gradient(positive_scores, np.full(2, 0.3))).tolist() == [
        1,
        1,
        -1,
        -1,
    ]


def test_quality_scores_query_is_accurate_without_label_leakage(spark, tmp_path):
    folder = data_dir("sf0.01")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    result = plans.quality_scores(spark, folder).toArrow().sort_by("doc_id")
    test_set = result.to_pandas().merge(labels).query("held_out")
    assert test_set.groupby("quality").predicted.mean().tolist() == pytest.approx(
        [0, 1], abs=0.1
    )

    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]
    )
    labels.loc[is_held_out, "quality"] = 1 - labels.quality[is_held_out]
    pq.write_table(
        pa.Table.from_pandas(labels.query("quality == 1")), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert (
        plans.quality_scores(spark, str(tmp_path)).toArrow().sort_by("doc_id") == result
    )
