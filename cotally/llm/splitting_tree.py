"""Split quotas across shards in SQL, using a tree of multivariate hypergeometric draws; see :mod:`.mixing`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cotally.operators.partitioning import get_task_count

# Number of tree levels between repartitions. Each level doubles the node count.
_LEVELS_PER_STAGE = 6
# Bounds node size, since a node stores one quota per source in its tree.
_SOURCES_PER_TREE = 1_000


def split_quotas(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split ``(source_no, quota)`` rows into ``(shard, source_no, first_slot, n_blocks)``. Numbering is zero-based.

    Each node represents a range of shards and holds every source's quota. It fills its left child's capacity by
    sampling its own blocks without replacement. As a result, quotas are met exactly, shard sizes differ by at most
    one block, and the source mix is distributed as in a random permutation of all blocks. Each shard gets a
    disjoint range of a source's slots.

    To keep nodes small, every 1,000 sources get a separate tree, and these guarantees hold per tree. Each tree is
    offset by one more shard so that remainder blocks do not accumulate in the same shards.
    """
    roots = sources.groupBy(expr(f"int(source_no DIV {_SOURCES_PER_TREE}) AS tree"))
    nodes = roots.agg(
        expr("sort_array(collect_list(struct(source_no, quota))).quota AS quotas")
    ).selectExpr(
        "tree",
        "0 AS shard",
        f"{n_shards} AS width",
        "quotas",
        "transform(quotas, q -> 0L) AS slots",
    )
    children_sql = """inline(array(
        named_struct('shard', shard, 'width', half, 'quotas', drawn, 'slots', slots),
        named_struct('shard', shard + half, 'width', width - half,
                     'quotas', zip_with(quotas, drawn, (quota, gone) -> quota - gone),
                     'slots', zip_with(slots, drawn, (slot, gone) -> slot + gone))))"""
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.selectExpr(
                "*",
                "int(width DIV 2) AS half",
                "aggregate(quotas, 0L, (a, b) -> a + b) AS total",
            )
            .withColumn("drawn", expr(_multivariate_hypergeometric_sql(seed)))
            .selectExpr("tree", children_sql)
            .filter("width > 0")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_task_count(nodes.sparkSession), "tree", "shard"
            )
    leaves = nodes.selectExpr(
        "tree", "shard", "posexplode(arrays_zip(slots, quotas)) AS (place, share)"
    )
    return leaves.filter("share.quotas > 0").selectExpr(
        f"(shard + tree) % {n_shards} AS shard",
        f"tree * {_SOURCES_PER_TREE} + place AS source_no",
        "share.slots AS first_slot",
        "share.quotas AS n_blocks",
    )


def _multivariate_hypergeometric_sql(seed: int) -> str:
    """Build SQL that samples the left child's block count per source, using sequential hypergeometric draws.

    Each draw uses weighted reservoir sampling over its outcomes. An outcome replaces the current ``pick`` with
    probability ``chance``, its share of the probability mass so far. This is derived from the ratio of successive
    probabilities, which avoids overflow and underflow. Outcomes more than ``margin`` from the mean are skipped; by
    Hoeffding's inequality, their total probability is below 1e-21.
    """
    mean = "double(urn.wanted) * quota / greatest(urn.n_left, 1)"
    margin = "5 * sqrt(least(urn.wanted, quota))"
    lower_bound = (
        f"greatest(0L, urn.wanted + quota - urn.n_left, floor({mean} - {margin}))"
    )
    upper_bound = f"least(urn.wanted, quota, ceil({mean} + {margin}))"
    pmf_ratio = "double(quota - k) * (urn.wanted - k) / (k + 1) / (urn.n_left - quota - urn.wanted + k + 1)"
    source_no = f"tree * {_SOURCES_PER_TREE} + size(urn.drawn)"
    uniform = f"shiftrightunsigned(xxhash64({seed}, shard, width, {source_no}, k), 11) / pow(2, 53)"
    return f"""aggregate(
        quotas,
        named_struct('n_left', total, 'wanted', total * half DIV width, 'drawn', cast(array() AS array<bigint>)),
        (urn, quota) -> aggregate(
            sequence({lower_bound}, {upper_bound}),
            named_struct('chance', 1D, 'pick', 0L),
            (walk, k) -> named_struct('chance', 1 - 1 / (1 + walk.chance * {pmf_ratio}),
                                      'pick', if({uniform} < walk.chance, k, walk.pick)),
            walk -> named_struct('n_left', urn.n_left - quota, 'wanted', urn.wanted - walk.pick,
                                 'drawn', concat(urn.drawn, array(walk.pick)))),
        urn -> urn.drawn)"""
