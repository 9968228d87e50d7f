"""Many-to-one joins against lookup tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from adtally.functions.keys import null_safe_join_condition
from adtally.scratch import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def join_on(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` using a null-safe join on ``keys``."""
    lookup_columns = [
        f"found.{column}" for column in lookup.columns if column not in keys
    ]
    return (
        df.alias("own")
        .join(
            lookup.alias("found"), null_safe_join_condition("own", "found", keys), how
        )
        .select("own.*", *lookup_columns)
    )


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``join_on``, for a derived lookup table of unknown size and possibly skewed keys.

    The lookup table is materialized first. Spark broadcasts it if its files are small, which
    avoids shuffling ``df``, and otherwise splits skewed partitions across several tasks.
    """
    return join_on(df, materialize(lookup), keys, how)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute the JSON size of ``df`` and add a broadcast hint if it is at most ``max_bytes``."""
    [size_bytes] = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df
