import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotally.llm import bin_packing, plans
from cotally.llm.sharding import assign_shards, write_shards
from tests.llm.support import LARGE_SCALE_SETTINGS, with_conflicting_columns
from tests.support import configured, data_dir, create_df

DOCUMENT_SIZES_SCHEMA = "doc_id bigint, size bigint, family string"


def brute_force_bin_packing(sizes: list[int], capacity: int) -> list[int]:
    """Return the best-fit bin for each item, in descending size order, by scanning all bins."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, best_bin = min(
            ((free, bin_id) for bin_id, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (best_bin == len(free_space))
        free_space[best_bin] -= size
        assignments.append(best_bin)
    return assignments


def get_bin_assignments(packing: bin_packing.Packing, n_items: int) -> list[int]:
    return [
        packing.bins[run - 1]
        for run in np.searchsorted(packing.starts, range(n_items), side="right")
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), max_size=150), st.integers(1, 100))
def test_histogram_packing_matches_brute_force(sizes, capacity):
    packing = bin_packing.best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    )
    assert get_bin_assignments(packing, len(sizes)) == brute_force_bin_packing(
        sizes, capacity
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=80), st.integers(1, 12))
def test_fit_into_respects_bin_limit_and_balances_load(sizes, n_bins):
    packing = bin_packing.fit_into(sorted(Counter(sizes).items(), reverse=True), n_bins)
    loads = np.bincount(
        get_bin_assignments(packing, len(sizes)), sorted(sizes, reverse=True)
    )
    assert len(loads) <= n_bins and loads.max() <= sum(sizes) / n_bins + max(sizes)


def test_bin_tree_stays_balanced():
    """Bins are inserted in ascending order, which would overflow the stack if the tree were unbalanced."""
    histogram = [(size, 1) for size in range(10_000, 5_000, -1)] + [
        (size, 1) for size in range(4_999, 0, -1)
    ]
    assert bin_packing.best_fit_decreasing(histogram, 10_000).n_bins == 5_000


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def test_sharding_edge_case_rows_matches_sequential_packing(spark, tmp_path, limits):
    rng = np.random.default_rng(1)
    rows = [
        (doc_id, int(rng.integers(1, 30)), f"f{rng.integers(90)}")
        for doc_id in range(150)
    ]
    rows += [(200, 5, "hot")] * 70 + [
        (None, 7, None),
        (201, None, None),
        (202, -4, "f1"),
        (203, 10**12, "long"),
    ]
    with configured(spark, limits):
        sizes_df = with_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SIZES_SCHEMA), "shard", "slot"
        )
        write_shards(
            assign_shards(sizes_df, "size", "family", capacity=100),
            str(tmp_path / "shards"),
        )
    result = (
        pq.read_table(tmp_path / "shards")
        .to_pandas()
        .fillna({"family": "none", "size": 0})
        .astype({"shard": int})
    )
    result["size"] = result["size"].clip(lower=0)

    family_sizes = sorted(result.groupby("family")["size"].sum(), reverse=True)
    assert len(result) == len(rows) and set(result["row"]) == {"row"}
    assert result.groupby("family").shard.nunique().max() == 1
    assert (
        result.groupby("shard")["size"].sum().tolist()
        == np.bincount(
            brute_force_bin_packing(family_sizes, 100), family_sizes
        ).tolist()
    )
    assert all(
        slots.tolist() == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )


def test_assign_shards_handles_empty_input_and_requires_capacity_or_shard_count(spark):
    assert (
        assign_shards(
            create_df(spark, [], DOCUMENT_SIZES_SCHEMA), "size", "family", n_shards=3
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_df(spark, [], DOCUMENT_SIZES_SCHEMA), "size", "family")


def test_document_shards_query_balances_all_shards(spark):
    folder = data_dir("sf0.01")
    docs = pq.read_table(f"{folder}/documents.parquet").to_pandas()
    result = (
        plans.document_shards(spark, folder)
        .toArrow()
        .to_pandas()
        .merge(docs, validate="1:1")
    )
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        len(result) == len(docs)
        and list(shard_sizes.index) == list(range(24))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert result.groupby("text").shard.nunique().max() == 1
    assert result["size"].tolist() == [len(text.encode()) + 8 for text in result.text]
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in result.text
    ]
