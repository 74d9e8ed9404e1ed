"""Incremental merges of new batches into stored results, without reprocessing earlier input.

Every merge takes a :class:`Store` and a ``delivery`` name that serves as the batch's idempotency key. Committed
batches are skipped, and an interruption leaves the existing tables readable, so a failed merge is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cotally.operators.cooccurrence import (
    FactoredMatrix,
    cooccurrence_delta,
    half_matrix,
    symmetrize,
    sum_cells,
)
from cotally.operators.joins import lookup
from cotally.operators.links import DATA_SUFFIX, combine_sightings, build_download_list
from cotally.operators.ranking import with_rank
from cotally.operators.ratings import (
    count_items_per_user,
    current_ratings,
    build_user_vectors,
)
from cotally.operators.recommend import distinct_users, filter_by_users
from cotally.operators.words import word_counts
from cotally.sources.scratch import materialize, get_size
from cotally.sources.store import Store, Table


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("corpus", "word").agg(expr("sum(cnt) AS cnt"))


def _combine_vectors(vectors: DataFrame) -> DataFrame:
    by_user_item = vectors.groupBy("user_id", "item_id")
    return by_user_item.agg(
        expr("max(rating) AS rating"), expr("sum(n_rows) AS n_rows")
    )


WORD_COUNTS = Table(
    "word_counts", "corpus string, word string, cnt bigint", _sum_counts
)
CURRENT_RATINGS = Table(
    "current_ratings",
    "user_id string, item_id bigint, rating double, rated_at timestamp",
    current_ratings,
)
USER_VECTORS = Table(
    "user_vectors",
    "user_id string, item_id bigint, rating double, n_rows bigint",
    _combine_vectors,
    "user_id",
)
HALF_MATRIX = Table(
    "half_matrix", "item_id bigint, other_item_id bigint, cnt bigint", sum_cells
)
# Users with oversized baskets, whose item pairs are excluded from HALF_MATRIX.
HUBS = Table("hubs", "user_id string", lambda users: users.distinct())
DOWNLOAD_LIST = Table(
    "download_list",
    "href string, file_name string, first_seen timestamp, last_seen timestamp",
    combine_sightings,
)


def merge_word_counts(
    store: Store, delivery: str, corpora: DataFrame, stopwords: DataFrame
) -> None:
    """Add the word counts of new ``(corpus, text)`` rows to ``WORD_COUNTS``."""
    store.commit(
        delivery, merge={WORD_COUNTS: word_counts(corpora, stopwords, ["corpus"])}
    )


def merge_current_ratings(store: Store, delivery: str, ratings: DataFrame) -> None:
    """Upsert ratings into ``CURRENT_RATINGS``. A late-arriving row never overwrites a newer one."""
    store.commit(delivery, merge={CURRENT_RATINGS: current_ratings(ratings)})


def merge_cooccurrence(
    store: Store, delivery: str, ratings: DataFrame, max_basket: int | None = None
) -> None:
    """Merge ratings into the stored co-occurrence matrix; see :func:`read_stored_matrix`.

    New ratings are paired with each user's existing ratings, so ``USER_VECTORS`` is updated in the same commit. Users
    who exceed ``max_basket`` items are added to ``HUBS``: their existing pairs are subtracted from the matrix, and no
    further pairs are generated for them. Read a matrix that has hubs with :func:`read_stored_factored_matrix`.
    """
    if store.has(delivery):
        return
    new_vectors = materialize(build_user_vectors(ratings))
    non_hub_vectors = materialize(_exclude_hubs(store, new_vectors))
    existing = read_user_rows(store, USER_VECTORS, non_hub_vectors)
    new_hubs = None
    if max_basket is not None:
        existing = materialize(existing)
        basket_sizes = count_items_per_user(
            _combine_vectors(existing.unionByName(non_hub_vectors))
        )
        new_hubs = materialize(
            basket_sizes.filter(f"n_items > {max_basket}").select("user_id")
        )
    if new_hubs is not None and get_size(new_hubs).rows:
        delta = cooccurrence_delta(
            existing, lookup(non_hub_vectors, new_hubs, ["user_id"], "left_anti")
        )
        decrements = half_matrix(filter_by_users(existing, new_hubs)).withColumn(
            "cnt", -col("cnt")
        )
        store.commit(
            delivery,
            merge={
                HALF_MATRIX: sum_cells(delta.union(decrements)),
                USER_VECTORS: new_vectors,
                HUBS: new_hubs,
            },
        )
    else:
        delta = (
            half_matrix(non_hub_vectors)
            if store.is_empty(USER_VECTORS)
            else cooccurrence_delta(existing, non_hub_vectors)
        )
        store.commit(delivery, merge={HALF_MATRIX: delta, USER_VECTORS: new_vectors})


def read_user_rows(store: Store, table: Table, users: DataFrame) -> DataFrame:
    """Read the rows whose ``user_id`` is in ``users``. Reads of ``USER_VECTORS`` use bucket pruning."""
    if store.is_empty(table):
        return store.read(table)
    users = materialize(distinct_users(users))
    return store.read(
        table, lambda df: lookup(df, users, ["user_id"], "left_semi"), buckets_of=users
    )


def read_stored_matrix(store: Store) -> DataFrame:
    """Read the full symmetric matrix from its stored upper triangle. The store must have no hubs."""
    if not store.is_empty(HUBS):
        raise ValueError(
            f"the cells in {store.folder} lack the pairs of its hubs; use stored_factored_matrix"
        )
    return symmetrize(store.read(HALF_MATRIX))


def read_stored_factored_matrix(store: Store, items: DataFrame) -> FactoredMatrix:
    """Read the factored matrix for scoring: the rows for the distinct ``items``, plus any hub baskets."""
    cells = store.read(
        HALF_MATRIX, lambda df: lookup(symmetrize(df), items, ["item_id"], "left_semi")
    ).filter("cnt > 0")
    if store.is_empty(HUBS) or store.read(HUBS).isEmpty():
        return FactoredMatrix(cells)
    hubs = materialize(with_rank(store.read(HUBS), ["user_id"]))
    baskets = lookup(read_user_rows(store, USER_VECTORS, hubs), hubs, ["user_id"])
    return FactoredMatrix(
        cells,
        materialize(
            baskets.selectExpr("int(rank) AS hub", "item_id", "n_rows AS weight")
        ),
    )


def delete_users(store: Store, users: DataFrame) -> list[str]:
    """Delete the stored ratings of ``users`` and subtract their item pairs from the matrix in a single commit.

    Pairs are computed only for these users' baskets. Users without stored ratings are a no-op, so deletion is
    idempotent. Afterwards, no live table file contains their rows. Returns the unreferenced directories from earlier
    runs that may still contain them; see :meth:`Store.purge`.
    """
    users = materialize(users.select("user_id").dropna().distinct())
    replacements = {}
    for table in (
        table
        for table in (USER_VECTORS, CURRENT_RATINGS, HUBS)
        if not store.is_empty(table)
    ):
        rows_to_delete = materialize(read_user_rows(store, table, users))
        if not get_size(rows_to_delete).rows:
            continue
        replacements[table] = store.read(
            table, lambda df: lookup(df, users, ["user_id"], "left_anti")
        )
        if table is USER_VECTORS:
            decrements = half_matrix(
                _exclude_hubs(store, rows_to_delete)
            ).withColumnRenamed("cnt", "loss")
            cells = lookup(
                store.read(HALF_MATRIX),
                decrements,
                ["item_id", "other_item_id"],
                "left",
            )
            replacements[HALF_MATRIX] = cells.withColumn(
                "cnt", expr("cnt - coalesce(loss, 0)")
            ).filter("cnt > 0")
    if replacements:
        store.commit(f"erasure-{store.version()}", replace=replacements)
    return store.purge(USER_VECTORS, CURRENT_RATINGS, HUBS, HALF_MATRIX)


def merge_download_list(
    store: Store, delivery: str, pages: DataFrame, suffix: str = DATA_SUFFIX
) -> None:
    """Upsert the absolute links of a new crawl into ``DOWNLOAD_LIST``. Links missing from the crawl are retained."""
    store.commit(delivery, merge={DOWNLOAD_LIST: build_download_list(pages, suffix)})


def _exclude_hubs(store: Store, vectors: DataFrame) -> DataFrame:
    return (
        vectors
        if store.is_empty(HUBS)
        else lookup(vectors, store.read(HUBS), ["user_id"], "left_anti")
    )
