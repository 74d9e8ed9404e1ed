"""Mixing sources to target weights, with SQL functions alone.

A source's documents are laid end to end in a random order, epoch after epoch, up to the source's target of words.
That stream is cut into blocks, whose number is the source's quota; a document belongs to the block it starts in.
A splitting tree (:mod:`.splitting_tree`) divides the quotas among the shards, each shard draws its blocks from a
permutation of the source's, and the documents are shuffled within the shard.

Every random choice is a hash of the seed and the data, so reruns and retries agree. Null is a source of its own.
Null and blank texts have no words and are never drawn, a long text simply spans several blocks, and a repeated
row is one more document. An empty table gives an empty mix. There may be any number of sources, of any size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from cotally.llm.bloom import BloomFilter
from cotally.llm.offsets import with_offsets
from cotally.llm.splitting_tree import split_quotas
from cotally.operators.joins import lookup
from cotally.operators.partitioning import get_task_count
from cotally.operators.ranking import with_rank
from cotally.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SHARDS = 32
_SHARD_WORDS = 2**25


@dataclass(frozen=True)
class MixConfig:
    """What to mix.

    ``weights`` maps sources to weights, 0 for those it leaves out. A sequence is instead repeated over the sources
    in code point order, null last. The mix has ``share`` times the words of the input. No source gives more than
    ``max_epochs`` times its size; the others make up for that by weight. Without ``n_shards``, there are enough
    shards of 2**25 words, and at least 32.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    n_shards: int | None = None
    block_words: int = 8_192
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.share, self.max_epochs)
        ):
            raise ValueError(
                "a recipe needs weights, and they, share and max_epochs must be finite and not negative"
            )
        if self.block_words < 1 or (self.n_shards is not None and self.n_shards < 1):
            raise ValueError("block_words and n_shards must be positive")


class MixPlan(NamedTuple):
    """A mix without its texts.

    ``documents`` is ``(doc_id, checksum, source_no, offset, size, taken)`` per input row, with the words that the
    mix takes of it, repeats counted. ``sources`` is ``(source, source_no, source_size, weight, target)``.
    ``draws`` is ``(doc_id, checksum, source_no, size, epoch, n_words, block, shard, position)`` per use of a
    document. Only a source's last draw may have ``n_words`` below ``size``, to meet the rounded target exactly.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame
    n_shards: int


def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixPlan:
    """Decide the mix from ``doc_id``, ``source`` and ``text``. The texts are read once and not shuffled."""
    size = (
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    draw = xxhash64(lit(recipe.seed), "doc_id", "text").alias("draw")
    sized = materialize(docs.select("doc_id", _row_checksum(), "source", size, draw))
    sources = _compute_source_targets(sized, recipe)
    n_words = sources.selectExpr("coalesce(sum(n_words), 0)").first()[0]
    n_shards = recipe.n_shards or max(math.ceil(n_words / _SHARD_WORDS), _MIN_SHARDS)

    # Inside an array, the null source equals itself.
    streams = sources.selectExpr(
        "array(source) AS source", "source_no", "source_size", "n_words AS cut"
    )
    numbered = lookup(
        sized.withColumn("source", array("source")), streams, ["source"]
    ).drop("source")
    placed = materialize(
        with_offsets(numbered, "source_no", "draw", "size", "doc_id", "checksum")
    )
    uses = (
        placed.filter("size > 0 AND offset < cut")
        .selectExpr(
            "*", "posexplode(sequence(offset, cut - 1, source_size)) AS (epoch, start)"
        )
        .withColumn("block", expr(f"start DIV {recipe.block_words}"))
    )
    draws = uses.join(
        _assign_blocks_to_shards(sources, n_shards, recipe).hint("merge"),
        ["source_no", "block"],
    ).selectExpr(
        *(
            "doc_id",
            "checksum",
            "source_no",
            "offset",
            "size",
            "epoch",
            "least(size, cut - start) AS n_words",
        ),
        *(
            "block",
            "shard",
            f"xxhash64({recipe.seed}, 'position', source_no, start) AS position",
        ),
    )
    taken = draws.groupBy("source_no", "offset", "size").agg(
        expr("sum(n_words) AS taken")
    )
    documents = placed.join(
        taken.hint("merge"), ["source_no", "offset", "size"], "left"
    ).selectExpr(
        "doc_id",
        "checksum",
        "source_no",
        "offset",
        "size",
        "coalesce(taken, 0) AS taken",
    )
    return MixPlan(documents, sources.drop("n_words"), draws.drop("offset"), n_shards)


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, one shuffled partition per shard.

    Documents stay whole, so a source's last one is used if at least half of it is wanted. A Bloom filter of the
    draws leaves unused texts behind in the scan, so a small mix of a large corpus shuffles little.
    """
    mix = plan_mix(docs, recipe)
    uses = materialize(
        mix.draws.filter("2 * n_words >= size").selectExpr(
            "struct(doc_id, checksum) AS key", "shard", "position"
        )
    )
    rows = docs.select(
        struct("doc_id", _row_checksum()).alias("key"), struct("*").alias("row")
    )
    likely, _ = BloomFilter.of_all(uses, xxhash64("key")).split(rows, xxhash64("key"))
    shards = uses.join(
        likely.dropDuplicates(["key"]).hint("merge"), "key"
    ).repartitionById(mix.n_shards, "shard")
    return shards.sortWithinPartitions("position").select("row.*")


def _compute_source_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """The sources with their targets, and those rounded as ``n_words``."""
    sizes = sized.groupBy("source").agg(expr("sum(size) AS source_size"))
    sources = materialize(
        with_rank(sizes, [asc_nulls_last("source")])
        .selectExpr("source", "int(rank - 1) AS source_no", "source_size")
        .withColumn("weight", _get_source_weight(recipe.weights))
        .withColumn(
            "most",
            expr(f"if(weight > 0, {float(recipe.max_epochs)}D * source_size, 0D)"),
        )
    )
    return materialize(
        sources.withColumn(
            "target",
            least(
                "most", col("weight") * _solve_words_per_weight(sources, recipe.share)
            ),
        )
        .withColumn("n_words", expr("least(floor(target + 0.5), floor(most))"))
        .drop("most")
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Hold the sources that reach their limit ``most`` there and share out the rest anew, until no more reach it."""
    level, n_held_before = 0.0, None
    while True:
        marked = sources.withColumn("held", col("most") <= col("weight") * level)
        n_words, held_words, free_weight, n_held = marked.selectExpr(
            "sum(source_size)",
            "sum(if(held, most, 0))",
            "sum(if(held, 0, weight))",
            "count_if(held)",
        ).first()
        if n_held == n_held_before or not free_weight:
            return level
        level = max(level, (share * n_words - held_words) / free_weight)
        n_held_before = n_held


def _get_source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]), col("source_no") % len(weights)
        )
    names = [name for name in weights if name is not None]
    place = array_position(lit(names).cast("array<string>"), col("source")).cast("int")
    named = get(lit([0.0, *(float(weights[name]) for name in names)]), place)
    return coalesce(named, lit(float(weights.get(None, 0))))


def _assign_blocks_to_shards(
    sources: DataFrame, n_shards: int, recipe: MixConfig
) -> DataFrame:
    """``(source_no, block, shard)``: a source's slots, ranked by a hash, are a permutation of its blocks."""
    quotas = sources.selectExpr(
        "source_no",
        f"(n_words + {recipe.block_words - 1}) DIV {recipe.block_words} AS quota",
    )
    slots = (
        split_quotas(quotas, n_shards, recipe.seed)
        .repartition(get_task_count(sources.sparkSession), "shard", "source_no")
        .selectExpr(
            "shard",
            "source_no",
            "explode(sequence(first_slot, first_slot + n_blocks - 1)) AS slot",
        )
        .selectExpr(
            "shard",
            "source_no",
            f"xxhash64({recipe.seed}, 'slot', source_no, slot) AS draw",
        )
    )
    return with_offsets(slots, "source_no", "draw", "1L", "shard").selectExpr(
        "source_no", "offset AS block", "shard"
    )


def _row_checksum() -> Column:
    """A hash of the whole row, which tells apart different rows with one ``doc_id``."""
    return xxhash64("text", to_json(struct("*").dropFields("text"))).alias("checksum")
