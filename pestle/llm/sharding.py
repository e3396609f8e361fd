"""Permute a table uniformly at random and split it into shards of exact sizes (Gustedt, 2008).

Assigning each row a random shard gives uneven sizes, and round-robin assignment is not uniformly random.
Under a uniform permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution, so that matrix is sampled first. Each partition then permutes its rows and
splits them by its counts, the rows are exchanged in one shuffle, and each shard is permuted again.

A million partitions times ten thousand shards would be too large a matrix to broadcast. In that case,
adjacent shards share a matrix column, whose rows are permuted together and assigned to them round-robin.
This is equally uniform and exact, and takes the same steps with the same number of tasks.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestle.llm.rows import pack_rows, unpack_rows
from pestle.storage import materialize

# Size limit for the broadcast matrix. Shards share columns if it would be exceeded.
MAX_MATRIX_ENTRIES = 1 << 22
# Cells are hash-partitioned, so several per partition are needed to avoid skew.
CELLS_PER_PARTITION = 16
# ``monotonically_increasing_id`` stores the row's rank in this many low bits, and the partition id above them.
RANK_BITS = 33
# NumPy's hypergeometric sampler requires a population smaller than this.
LARGEST_URN = 10**9


def shuffle_into_shards(rows: DataFrame, n_shards: int, *, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard. Shard sizes differ by at most one row.

    Every permutation is equally likely. The result is deterministic for a given seed and input partitioning.
    Assignment ignores row values, so nulls, ties and text lengths do not matter, and duplicate rows are
    placed independently. With fewer rows than shards, the last shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    # Materialize so that the counts below and any retried task see the same partitions and ranks.
    permuted = materialize(_permute_partitions(rows, seed), "permuted").withColumns(
        {
            "origin": F.shiftright("place", RANK_BITS),
            "rank": F.col("place") % (1 << RANK_BITS),
        }
    )
    counts = dict(permuted.groupBy("origin").count().collect())
    partition_sizes = np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )
    shards_per_column = math.ceil(
        n_shards / (MAX_MATRIX_ENTRIES // len(partition_sizes))
    )
    matrix = sample_communication_matrix(
        partition_sizes, n_shards, np.random.default_rng(seed), shards_per_column
    )

    first_shard = F.col("column") * shards_per_column
    shuffled = _permute_columns(_route_rows(permuted, matrix), matrix.shape[1], seed)
    shuffled = shuffled.withColumn(
        "width", F.least(F.lit(shards_per_column), n_shards - first_shard)
    )
    shard = (first_shard + F.col("number") % F.col("width")).cast("int")
    return unpack_rows(shuffled, {"shard": shard, "slot": F.expr("number DIV width")})


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def sample_communication_matrix(
    partition_sizes: np.ndarray,
    n_shards: int,
    rng: np.random.Generator,
    shards_per_column: int = 1,
) -> np.ndarray:
    """Sample how many rows each partition (matrix row) sends to each group of ``shards_per_column`` shards.

    Row and column sums match the partition sizes and target shard sizes exactly.
    """
    base_size, remainder = divmod(int(partition_sizes.sum()), n_shards)
    remaining = partition_sizes.astype(np.int64)
    columns = []
    for start in range(0, n_shards, shards_per_column):
        n_rows = sum(
            base_size + (shard < remainder)
            for shard in range(start, min(start + shards_per_column, n_shards))
        )
        columns.append(_draw(remaining, n_rows, rng))
        remaining = remaining - columns[-1]
    return np.column_stack(columns)


def _draw(
    population: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    Sampling is equivalent to selecting the items with the lowest random keys. While the population is
    too large for NumPy, a binomial draw splits it into lower and upper key halves. Each split either
    selects the whole lower half or discards the whole upper half.
    """
    sampled = np.zeros_like(population)
    while population.sum() >= LARGEST_URN:
        lower = rng.binomial(population, 0.5)
        if lower.sum() <= n_samples:
            sampled = sampled + lower
            n_samples = n_samples - int(lower.sum())
            population = population - lower
        else:
            population = lower
    return sampled + rng.multivariate_hypergeometric(population, n_samples)


def _permute_partitions(rows: DataFrame, seed: int) -> DataFrame:
    random_key = F.xxhash64(F.lit(seed), F.lit("send"), F.monotonically_increasing_id())
    permuted = pack_rows(
        rows.coalesce(MAX_MATRIX_ENTRIES), draw=random_key
    ).sortWithinPartitions("draw")
    return permuted.withColumn("place", F.monotonically_increasing_id()).drop("draw")


def _route_rows(permuted: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add each row's matrix ``column``, using a binary search over its partition's rank boundaries."""
    routed = permuted.join(
        F.broadcast(_build_rank_boundaries(permuted.sparkSession, matrix)), "origin"
    ).withColumn("column", F.lit(0))
    # Use one projection per step: a lambda would fall back from codegen and copy the boundaries into every row.
    for power in reversed(range((matrix.shape[1] - 1).bit_length())):
        candidate = F.col("column") + (1 << power)
        reached_boundary = F.get("cuts", candidate - 1) <= F.col("rank")
        routed = routed.withColumn(
            "column", F.when(reached_boundary, candidate).otherwise(F.col("column"))
        )
    return routed


def _build_rank_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return each partition's rank boundaries between consecutive matrix columns."""
    boundaries = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(boundaries).alias("origin", "cuts")
    )


def _permute_columns(routed: DataFrame, n_columns: int, seed: int) -> DataFrame:
    """Add ``number``, each row's position in its matrix column when ordered by a new random key.

    The key range is bucketed into cells so that no task sorts a whole shard.
    """
    n_partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_bits = max(1, (CELLS_PER_PARTITION * n_partitions // n_columns).bit_length())
    random_key = F.xxhash64(F.lit(seed), F.lit("receive"), "place")
    bucketed = routed.withColumns(
        {"draw": random_key, "cell": F.shiftright(random_key, 64 - cell_bits)}
    )

    # The broadcast offsets have one row per cell: at most 32 per shuffle partition, or 2 per matrix column.
    cell_keys = ["column", "cell"]
    running_total = F.sum("count").over(Window.partitionBy("column").orderBy("cell"))
    offsets = (
        bucketed.groupBy(cell_keys)
        .count()
        .select(*cell_keys, (running_total - F.col("count")).alias("start"))
    )
    rank_in_cell = F.row_number().over(
        Window.partitionBy(cell_keys).orderBy("draw", "place")
    )
    return bucketed.join(F.broadcast(offsets), cell_keys).withColumn(
        "number", F.col("start") + rank_in_cell - 1
    )
