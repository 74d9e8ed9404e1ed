"""Size thresholds that control how work is partitioned into tasks.

Each is a Spark config and can be tuned with ``--conf``. Work that exceeds a limit is split further; no rows are
dropped. Exact results do not depend on the limits, and fitted models keep the same algorithm and guarantees.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session config and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast or sent to tasks as a model.
BROADCAST_BYTES = Limit("spark.cotally.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of stopwords inlined as a literal set in the query plan.
INLINE_WORDS = Limit("spark.cotally.inlineWords", 5_000)

# Block size for generating pairs within a group.
PAIR_BLOCK = Limit("spark.cotally.pairBlock", 512)

# Maximum basket size for pair generation in the recommendation stream; users with more items are stored as hubs.
HUB_ITEMS = Limit("spark.cotally.hubItems", 4_096)

# Maximum rows per join key that a lookup join processes in a single task.
KEY_ROWS = Limit("spark.cotally.keyRows", 1_000_000)

# Rows per task for aggregations and sorts whose row count is computed in advance.
TASK_ROWS = Limit("spark.cotally.taskRows", 1_000_000)

# Edges per task for local graph contraction.
SHARE_EDGES = Limit("spark.cotally.shareEdges", 100_000)

# Ratings and matrix cells per scoring tile.
TILE_RATINGS = Limit("spark.cotally.tileRatings", 500_000)
TILE_CELLS = Limit("spark.cotally.tileCells", 2_000_000)

# Vectors per tile side when comparing two vector tables.
VECTOR_BLOCK = Limit("spark.cotally.vectorBlock", 2_048)

# Tokens each task trains word vectors on before updates are merged across tasks.
SHARD_TOKENS = Limit("spark.cotally.shardTokens", 4_000_000)

# Maximum size of a word vector table that is replicated to every Python worker.
WORKER_MODEL_BYTES = Limit("spark.cotally.workerModelBytes", 8 * 1024 * 1024)

# Tokens and texts per embedding batch. With a larger model, each batch receives only the model rows it uses.
EMBED_TOKENS = Limit("spark.cotally.embedTokens", 100_000)

# Input bytes per streaming micro-batch, so a large backlog is committed incrementally.
MICRO_BATCH_BYTES = Limit("spark.cotally.microBatchBytes", 256 * 1024**3)
