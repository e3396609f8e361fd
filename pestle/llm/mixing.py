"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the budget proportional to its weight, up to a maximum number of
epochs. Sources that would exceed this cap are clamped, and the excess is redistributed among the others
until none exceeds it. Each source then contributes all its documents once per full epoch, plus a seeded
sample for the remaining fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.functions.columns import sum_or_zero
from pestle.llm.arrays import WORD_PATTERN
from pestle.llm.rows import document_key, pack_rows, unpack_rows, text_or_empty
from pestle.operators.groups import with_row_number, with_running_totals
from pestle.storage import Scratch, materialize


def word_count() -> Column:
    """Count the words in a document. This is the default size measure."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to emit.

    ``docs`` has a ``source`` column, and ``weights`` has ``source`` and ``weight``. The budget is
    ``budget_share`` times the corpus size, measured in words unless ``size`` is provided. Targets are
    capped at ``max_epochs`` times the source size, so the budget may not be fully used. A source's sampled
    size differs from its target by at most half the size of its largest document.

    Null is treated as a regular source. Sources with no positive weight or with zero size are excluded
    from the mix, and multiple weights for a source are summed. Null and negative sizes count as 0. Sampling
    depends only on the seed, ids and texts, so it is deterministic under any partitioning; rows with the
    same id and text are sampled together, as one larger document.
    """
    planned = _build_mix_plan(docs, weights, budget_share, max_epochs, size, seed)
    return unpack_rows(
        planned, {name: name for name in ("size", "source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated the number of times computed by :func:`plan_mix`."""
    planned = _build_mix_plan(docs, weights, budget_share, max_epochs, size, seed)
    return unpack_rows(
        planned.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source", F.lit(0).alias("corpus")).distinct()
    numbered = with_row_number(
        sources, "corpus", [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("number") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` and ``epochs`` to ``sources``, which has one row per source with ``source_size`` and ``weight``.

    Each iteration runs one aggregation and clamps every source that exceeds its capacity at the current fill level.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * float(max_epochs)
    budget = budget_share * sources.agg(sum_or_zero(size)).first()[0]
    fill_level = 0.0
    while True:
        is_capped = weight * fill_level > capacity
        capped_size, uncapped_weight = sources.agg(
            sum_or_zero(capacity, is_capped), sum_or_zero(weight, ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= fill_level
        ):
            break
        fill_level = (budget - capped_size) / uncapped_weight
    epochs = (
        F.when(size == 0, 0.0)
        .when(is_capped, float(max_epochs))
        .otherwise(weight * fill_level / size)
    )
    return sources.withColumns(
        {"target": F.least(weight * fill_level, capacity), "epochs": epochs}
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    # Wrap the join key in a struct to make the joins null-safe.
    source_key = F.struct("source")
    rows = pack_rows(
        docs,
        source=source_key,
        size=F.greatest(word_count() if size is None else size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), document_key()),
    )
    source_weights = weights.groupBy(source_key.alias("source")).agg(
        F.sum(F.greatest("weight", F.lit(0.0))).alias("weight")
    )
    with Scratch(docs.sparkSession) as scratch:
        sizes_by_hash = scratch.store(
            rows.groupBy("source", "draw").agg(F.sum("size").alias("size")), "draws"
        )
        source_sizes = sizes_by_hash.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = scratch.store(
            source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0}),
            "sources",
        )
        targets = allocate_source_budgets(sources, budget_share, max_epochs)
        # Materialize for accurate size statistics, so Spark can avoid shuffling the texts when the plan is small.
        plan = materialize(
            targets.join(
                _find_sampling_thresholds(sizes_by_hash, targets), "source", "left"
            ),
            "mix-plan",
        )
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return rows.join(plan, "source").withColumn(
        "copies", F.floor("epochs").cast("int") + extra_copy
    )


def _find_sampling_thresholds(
    sizes_by_hash: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold for each source whose sample comes closest to filling its fractional epoch."""
    remainders = targets.select(
        "source", (F.col("epochs") % 1 * F.col("source_size")).alias("remainder")
    )
    return (
        with_running_totals(
            sizes_by_hash, "source", ["draw"], {"through": F.col("size")}
        )
        .join(remainders, "source")
        .filter(F.col("through") - F.col("size") / 2 < F.col("remainder"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
