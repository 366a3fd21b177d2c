"""Change data capture (CDC) for the price store, derived from the message log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.times import SECOND_MS, period_index
from tickplay.operators.sequences import with_lag, with_running_total
from tickplay.plans.ticks import (
    LOG_ORDER,
    LOGGED_TICK_SCHEMA,
    TICK_KEY,
    TICK_VALUE_COLUMNS,
)
from tickplay.sources.schemas import (
    AMOUNT,
    FLAG,
    LONG,
    MESSAGE_METADATA_SCHEMA,
    TEXT,
    TICK_SCHEMA,
    build_schema,
)

# Either a message (`counts` is true) or a previously stored row, which may have no log position.
KEY_VERSION_SCHEMA = build_schema(LOGGED_TICK_SCHEMA, counts=FLAG)
CHANGE_SCHEMA = build_schema(
    build_schema(
        MESSAGE_METADATA_SCHEMA, operation=TEXT, revision=LONG, old_price=AMOUNT
    ),
    TICK_SCHEMA,
)


def detect_changes(versions: DataFrame) -> DataFrame:
    """Return the messages that `insert` a key or `update` any of its values, with `old_price`."""
    is_insert = F.col("previous").isNull()
    has_changed = ~F.col("previous").eqNullSafe(F.struct(*TICK_VALUE_COLUMNS))
    changes = with_lag(
        versions,
        TICK_KEY,
        LOG_ORDER,
        _log_second(),
        TICK_VALUE_COLUMNS,
        keep=F.col("counts") & has_changed,
    )
    return changes.select(
        *LOGGED_TICK_SCHEMA.names,
        F.when(is_insert, "insert").otherwise("update").alias("operation"),
        F.col("previous.trade_price").alias("old_price"),
    )


def with_revision(changes: DataFrame) -> DataFrame:
    """Add `revision`, the 1-based sequence number of each change within its key."""
    numbered_changes = with_running_total(
        changes, TICK_KEY, LOG_ORDER, _log_second(), F.lit(1)
    )
    return numbered_changes.withColumnRenamed("running", "revision").select(
        CHANGE_SCHEMA.names
    )


def _log_second() -> Column:
    return F.coalesce(period_index("logged_at", SECOND_MS), F.lit(-(2**63)))
