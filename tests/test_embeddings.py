"""Tests for embedding synthetic texts with a model that is too large to broadcast."""

from cotally import limits
from cotally.operators.embeddings import embed_texts
from cotally.sources.scratch import materialize
from tests.support import configured, collect_sorted_rows


def test_large_model_produces_identical_vectors_without_being_collected(
    spark, monkeypatch
):
    vector_expr = "transform(sequence(1, 100), dim -> hash(id, dim) / 1E9) AS vector"
    model_df = materialize(
        spark.range(12_000).selectExpr("string(id) AS word", vector_expr)
    )
    words_expr = "transform(sequence(0, id % 9), place -> string(pmod(hash(id % 90, place), 15000)))"
    tokens_expr = (
        f"CASE WHEN id = 1 THEN array() WHEN id > 1 THEN {words_expr} END AS tokens"
    )
    texts_df = spark.range(200).selectExpr(
        "id AS shard", "timestamp_seconds(id) AS posted_at", tokens_expr
    )
    with configured(
        spark, {limits.WORKER_MODEL_BYTES.key: limits.BROADCAST_BYTES.default}
    ):
        expected = collect_sorted_rows(embed_texts(texts_df, model_df, 100))

    monkeypatch.setattr(type(model_df), "toArrow", None)
    with configured(spark, {limits.EMBED_TOKENS.key: 4}):
        assert collect_sorted_rows(embed_texts(texts_df, model_df, 100)) == expected
        assert (
            collect_sorted_rows(
                embed_texts(texts_df.filter("shard < 2"), model_df, 100)
            )
            == expected[:2]
        )
