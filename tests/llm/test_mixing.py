import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cotally.llm import plans
from cotally.llm.mixing import MixConfig, mix_documents, plan_mix
from cotally.llm.splitting_tree import split_quotas
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    measure_max_shuffle_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import configured, data_dir, create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Word counts per source: big 1,000, small 20, null 100, unwanted 80 and blank 0.
DOCUMENT_ROWS = [
    *(
        (
            doc_id,
            "one two\tthree\nfour\x0bfive six seven eight nine\xa0still ten",
            "big",
        )
        for doc_id in range(100)
    ),
    *[(100, "a b c d e", "small")] * 2,
    (None, "w " * 10, "small"),
    *[
        (101, "w " * 100, None),
        (102, None, None),
        (103, "w " * 80, "unwanted"),
        (104, " \n", "blank"),
    ],
]
RECIPE = MixConfig(
    {"big": 4, "small": 2, None: 1, "blank": 5}, n_shards=5, block_words=20
)


def test_split_quotas_meets_quotas_and_follows_hypergeometric_distribution(spark):
    quotas = [1_200, 0, 2_797, 3]
    sources = create_df(spark, list(enumerate(quotas)), "source_no int, quota bigint")
    allocations = (
        split_quotas(sources, 500, seed=1).toArrow().to_pandas().sort_values("shard")
    )
    assert allocations.groupby("shard").n_blocks.sum().tolist() == [8] * 500
    for source_no, group in allocations.groupby("source_no"):
        assert [*group.first_slot, quotas[source_no]] == [0, *group.n_blocks.cumsum()]

    observed = np.bincount(
        allocations[allocations.source_no == 0].n_blocks, minlength=9
    )[1:6]
    probabilities = [
        math.comb(1_200, k) * math.comb(2_800, 8 - k) / math.comb(4_000, 8)
        for k in range(1, 6)
    ]
    expected = 500 * np.array(probabilities)
    assert ((observed - expected) ** 2 / expected).sum() < 20


def test_targets_are_capped_redistributed_and_met_regardless_of_physical_plan(spark):
    docs = create_df(spark, DOCUMENT_ROWS, DOCUMENTS_SCHEMA)
    mix = plan_mix(docs, RECIPE)
    targets = {"big": 912, "blank": 0, "small": 60, "unwanted": 0, None: 228}
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        targets
    )

    allocations = mix.documents.toArrow().to_pandas()
    assert (
        len(allocations) == len(DOCUMENT_ROWS)
        and (allocations.taken <= 3 * allocations["size"]).all()
    )
    assert allocations.groupby("source_no").taken.sum().tolist() == list(
        targets.values()
    )
    draws = collect_sorted_rows(
        mix.draws.select("shard", "source_no", "block", "position", "doc_id", "n_words")
    )
    assert len({draw[:3] for draw in draws}) == len({draw[1:3] for draw in draws})
    assert "Python" not in get_executed_plan(mix.draws)
    with configured(spark, LARGE_SCALE_SETTINGS):
        rerun_draws = plan_mix(docs.repartition(3), RECIPE).draws
        assert (
            collect_sorted_rows(
                rerun_draws.select(
                    "shard", "source_no", "block", "position", "doc_id", "n_words"
                )
            )
            == draws
        )


def test_many_sources_with_skew_meet_targets_in_balanced_shards(spark):
    source_expr = "if(id < 20000, lpad(id, 5, '0'), NULL) AS source"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 7) AS text", source_expr
    )
    mix = plan_mix(docs, MixConfig([1, 2, 3], n_shards=8, block_words=4))
    sources = mix.sources.toArrow().to_pandas().sort_values("source_no")
    assert (
        sources.source_no.tolist() == list(range(20_001))
        and sources.source[:-1].is_monotonic_increasing
    )
    assert sources.target.sum() == pytest.approx(sources.source_size.sum())
    words_per_weight = (sources.target / sources.weight).max()
    np.testing.assert_allclose(
        sources.target,
        np.minimum(3 * sources.source_size, words_per_weight * sources.weight),
    )

    draws = mix.draws.toArrow().to_pandas()
    np.testing.assert_allclose(
        draws.groupby("source_no").n_words.sum(), sources.target, atol=0.5
    )
    shard_sizes = draws.groupby("shard").n_words.sum()
    assert (
        shard_sizes.index.tolist() == list(range(8))
        and shard_sizes.max() < 1.1 * shard_sizes.min()
    )


def test_mix_preserves_full_rows_in_shuffled_shards(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_ROWS, DOCUMENTS_SCHEMA), "shard", "position"
    )
    mixed = (
        mix_documents(docs, RECIPE)
        .selectExpr("*", "spark_partition_id() AS part")
        .collect()
    )
    input_rows = [tuple(row) for row in docs.collect()]
    assert all(tuple(row)[:-1] in input_rows for row in mixed)
    assert Counter(row.source for row in mixed) == {"big": 91, "small": 9, None: 2}
    big_doc_ids = [row.doc_id for row in mixed if row.source == "big"]
    assert (
        len(set(big_doc_ids)) == 91
        and big_doc_ids != sorted(big_doc_ids)
        and {row.part for row in mixed} == set(range(5))
    )


def test_small_mix_filters_before_shuffle_and_is_unchanged_by_saturated_bloom_filter(
    spark,
):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text", "'web' AS source"
    )
    config = MixConfig([1], share=0.02, n_shards=2)
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        mixed = mix_documents(docs, config)
        assert 100 == mixed.count() <= measure_max_shuffle_rows(mixed, "row") < 110
    with configured(spark, LARGE_SCALE_SETTINGS):
        assert mix_documents(docs, config).collect() == mixed.collect()


def test_long_document_is_capped_at_target_and_empty_input_returns_no_rows(spark):
    config = MixConfig([1], share=0.5, n_shards=2)
    assert (
        plan_mix(create_df(spark, [(1, "w " * 300_000, "a")], DOCUMENTS_SCHEMA), config)
        .documents.first()
        .taken
        == 150_000
    )
    assert mix_documents(create_df(spark, [], DOCUMENTS_SCHEMA), config).count() == 0


def test_source_mix_respects_source_weights(spark):
    sf_dir = data_dir("sf0.001")
    docs = pq.read_table(f"{sf_dir}/documents.parquet").to_pandas()
    result = (
        plans.source_mix(spark, sf_dir)
        .toArrow()
        .to_pandas()
        .merge(docs, validate="1:1")
    )
    assert len(result) == len(docs) and result["size"].tolist() == [
        len(text.encode().split()) for text in result.text
    ]

    sizes = result.groupby("source")["size"].sum().to_numpy()
    weights = np.arange(len(sizes)) % 3 + 1
    targets = None
    capped = np.zeros(len(sizes), bool)
    while targets is None or (targets > 3 * sizes).any():
        words_per_weight = (sizes.sum() - 3 * sizes[capped].sum()) / weights[
            ~capped
        ].sum()
        targets = np.where(capped, 3 * sizes, weights * words_per_weight)
        capped |= targets > 3 * sizes
    assert result.groupby("source").target.first().tolist() == pytest.approx(targets)
    assert result.groupby("source").taken.sum().tolist() == pytest.approx(
        targets, abs=0.5
    )
