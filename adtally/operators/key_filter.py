"""A Bloom filter of fact keys, stored as a table so it need not fit in memory on one node.

Each key sets a few bits in a single 64-bit word of its day's filter. Building the filter is
an aggregation and probing it is a join, both on uniformly distributed keys. At four keys per
word, the false positive rate is about 1 in 250.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

from adtally.functions.keys import hash_columns
from adtally.functions.times import partition_day
from adtally.schema import FACT_KEY

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_SIZES_SCHEMA = "date_str string, words bigint"
_WORDS_SCHEMA = "date_str string, word bigint, bits bigint"


def _build_bit_mask() -> Column:
    """Build a key's bit mask, using six bits of its hash for each bit position."""
    positions = (
        shiftright("_hash", 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", expr("1L"), pos.cast("int")) for pos in positions
    )
    return reduce(Column.bitwiseOR, bits)


def _select_keys_with_day(df: DataFrame) -> DataFrame:
    # Derive the day from the key so that facts stored in the wrong partition still match.
    return df.select(*FACT_KEY, partition_day("event_timestamp").alias("date_str"))


def _place(keys: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each key's ``word`` index and bit ``mask``. ``sizes`` has at most one row per day."""
    return (
        keys.join(broadcast(sizes), "date_str", "left")
        .withColumn("_hash", hash_columns(FACT_KEY))
        .withColumns(
            {"word": pmod(xxhash64("_hash"), "words"), "mask": _build_bit_mask()}
        )
    )


def _read_sizes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SIZES_SCHEMA).parquet(f"{path}/sizes")


def save_key_filter(facts: DataFrame, path: str) -> None:
    """Write a Bloom filter of the fact keys to a new directory (about three bytes per fact)."""
    keys = _select_keys_with_day(facts)
    sizes = keys.groupBy("date_str").agg(
        ceil(count("*") / _KEYS_PER_WORD).alias("words")
    )
    sizes.write.parquet(f"{path}/sizes")
    key_masks = _place(keys, _read_sizes(facts.sparkSession, path))
    words = key_masks.groupBy("date_str", "word").agg(bit_or("mask").alias("bits"))
    words.write.parquet(f"{path}/words")


def screen_keys(records: DataFrame, path: str) -> DataFrame:
    """Return distinct keys with a ``maybe_stored`` flag; false means the key is definitely new."""
    spark = records.sparkSession
    words = spark.read.schema(_WORDS_SCHEMA).parquet(f"{path}/words")
    keys = _select_keys_with_day(records.select(*FACT_KEY).distinct())
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return (
        _place(keys, _read_sizes(spark, path))
        .join(words, ["word", "date_str"], "left")
        .select(*FACT_KEY, all_bits_set.alias("maybe_stored"))
    )
