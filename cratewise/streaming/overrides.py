"""Current override per allocation line from the planners' append-only edit log.

The log can deliver an edit twice (same id) and late (after edits stamped later). The
stream drops repeated ids with a stateful de-duplication; the fold keeps, per line, the
edit with the greatest ``edited_at`` (then greatest id), so a late edit replaces the state
only when it wins that order, and counts the distinct edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.streaming.runner import fold_stream

OVERRIDE_SCHEMA = ("override_id bigint, alert_id string, ship_to_code string, sku_code string, "
                   "ship_date date, final_qty double, edited_at timestamp, edited_by string")
LINE = ["alert_id", "ship_to_code", "sku_code", "ship_date"]
STATE_COLUMNS = [*LINE, "final_qty", "edited_at", "override_id", "Edits"]


def _reduce(events: DataFrame) -> DataFrame:
    order = F.struct("edited_at", "override_id")
    latest = F.max_by(F.struct("final_qty", "edited_at", "override_id"), order)
    return (events.groupBy(*LINE).agg(latest.alias("_l"), F.sum("Edits").alias("Edits"))
            .select(*LINE, "_l.final_qty", "_l.edited_at", "_l.override_id", F.col("Edits").cast("bigint")))


def stage_overrides(batch: DataFrame, epoch: int) -> DataFrame:
    """One batch of (already de-duplicated) edits in the form of the per-line state."""
    return batch.select(*[F.trim(c).alias(c) if c in ("alert_id", "ship_to_code", "sku_code") else F.col(c)
                          for c in LINE], "final_qty", "edited_at", "override_id",
                        F.lit(1).cast("bigint").alias("Edits"))


def override_state_stream(stream: DataFrame, state_folder: str, checkpoint: str) -> DataFrame | None:
    """Run the override log stream to completion; returns the current-state table."""
    deduplicated = stream.dropDuplicates(["override_id"])
    return fold_stream(deduplicated, state_folder, checkpoint, stage_overrides, _reduce, LINE)
