"""Split a growing table into incremental loads by arrival time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestle.errors import BackdatedRowsError
from pestle.functions.times import in_time_range

# The watermark recorded when the source table is empty.
INITIAL_WATERMARK = datetime(1970, 1, 1)


@dataclass(frozen=True)
class IncrementalLoad:
    """The ``rows`` of one load and the ``progress`` state that must be committed atomically with them."""

    number: int
    rows: DataFrame
    progress: Mapping[str, object]


def get_pending_loads(
    source_df: DataFrame,
    arrival_column: str,
    progress: Mapping[str, object],
    boundaries: Sequence[datetime] = (),
    arrived_before: datetime | None = None,
) -> list[IncrementalLoad]:
    """Return the loads after those in ``progress``, split at ``boundaries``. Empty progress yields at least one.

    The last load ends just after the latest arrival time seen, so later rows go into a new load.
    Raises ``ValueError`` if a boundary falls inside a completed load, and
    :class:`~pestle.errors.BackdatedRowsError` if new rows have appeared in the range of completed loads.
    """
    load_ends = [datetime.fromisoformat(end) for end in progress.get("load_ends", ())]
    watermark = load_ends[-1] if load_ends else None
    invalid_cutoffs = [
        cutoff
        for cutoff in (*boundaries, arrived_before)
        if cutoff and watermark and cutoff < watermark and cutoff not in load_ends
    ]
    if invalid_cutoffs:
        raise ValueError(
            f"the boundary {invalid_cutoffs[0]} lies inside a finished load; those reach up to {watermark}"
        )

    cutoffs = sorted(
        {cutoff for cutoff in boundaries if watermark is None or cutoff > watermark}
    )
    latest_arrival, total_count, count_before_watermark, *counts_before_cutoffs = (
        source_df.filter(in_time_range(arrival_column, before=arrived_before))
        .agg(
            F.max(arrival_column),
            F.count("*"),
            *(
                F.count_if(in_time_range(arrival_column, before=cutoff))
                for cutoff in (watermark, *cutoffs)
            ),
        )
        .first()
    )
    if load_ends and count_before_watermark > progress["rows"]:
        raise BackdatedRowsError(
            f"{count_before_watermark - progress['rows']} new rows claim to have arrived before {watermark}"
        )
    new_watermark = (
        latest_arrival + timedelta(microseconds=1)
        if latest_arrival
        else INITIAL_WATERMARK
    )
    if load_ends and new_watermark <= watermark:
        return []

    loads = []
    cumulative_counts = {
        cutoff: row_count
        for cutoff, row_count in zip(cutoffs, counts_before_cutoffs, strict=True)
        if cutoff < new_watermark
    } | {new_watermark: total_count}
    for end, row_count in cumulative_counts.items():
        load_ends.append(end)
        load_progress = {
            "load_ends": [load_end.isoformat() for load_end in load_ends],
            "rows": row_count,
        }
        loads.append(
            IncrementalLoad(
                len(load_ends),
                source_df.filter(
                    in_time_range(arrival_column, since=watermark, before=end)
                ),
                load_progress,
            )
        )
        watermark = end
    return loads
