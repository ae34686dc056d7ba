"""Join helpers that handle skewed keys and inputs too large to fit in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelflake.functions.text import quote_name
from shelflake.session import get_setting_bytes, materialize, materialize_with_metrics

_SIEVE_BITS = 20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's size in bytes within a row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        terms = [
            _byte_size_sql(f"{expr}.{quote_name(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        terms = [
            f"ifnull(aggregate({expr}, 0L, (sum, item) -> sum + {_byte_size_sql('item', data_type.elementType)}), 0)"
        ]
    elif isinstance(data_type, MapType):
        accessors = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        terms = [
            _byte_size_sql(f"{func}({expr})", ArrayType(item_type))
            for func, item_type in accessors.items()
        ]
    else:
        terms = (
            [f"ifnull(octet_length({expr}), 0)"]
            if isinstance(data_type, StringType | BinaryType)
            else []
        )
    return " + ".join(["8L", *terms])


def total_bytes(df: DataFrame) -> str:
    """Build a SQL aggregate for the total size of all rows in bytes."""
    return f"sum({' + '.join(_byte_size_sql(quote_name(field.name), field.dataType) for field in df.schema)})"


def with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size``, an upper bound in bytes, fits the threshold, else a sort-merge join."""
    return df.hint("broadcast" if size <= broadcast_limit(df.sparkSession) else "merge")


def with_measured_join_hint(df: DataFrame) -> DataFrame:
    """Measure a DataFrame and hint a broadcast join if it fits the threshold, else a sort-merge join.

    Spark's size estimate for an aggregate or a file listing can be off by orders of magnitude in either
    direction, and adaptive query execution (AQE) only gets the actual size after shuffling the large side.
    """
    return with_join_hint(df, df.selectExpr(total_bytes(df)).first()[0] or 0)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and choose the join strategy from its measured size."""
    lookup_df, (size,) = materialize_with_metrics(df, total_bytes(df))
    return with_join_hint(lookup_df, size)


def join_group_aggregates(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates using a null-safe join key.

    The keys are combined into one struct. Besides making nulls match, this forces a separate shuffle
    of the aggregated side, which AQE needs in order to split a skewed key across tasks.
    """
    join_key = F.struct(*keys)
    keyed_agg_df = agg_df.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key).join(keyed_agg_df, "_key", how).drop("_key")
    )


def split_by_bloom_filter(
    rows: DataFrame, digest: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on a 64-bit ``digest``, without shuffling them.

    The single column of ``lookup_df`` is broadcast as a blocked Bloom filter of at most ``2 ** 20`` blocks.
    With four million digests the false positive rate is 1 in 200, so possible matches still need an exact check.
    """
    block = F.expr(f"_digest & {(1 << _SIEVE_BITS) - 1} AS _block")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {_SIEVE_BITS + 6 * n}) & 63))"
        for n in range(4)
    )
    bloom_df = materialize(
        lookup_df.toDF("_digest").groupBy(block).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    joined_df = (
        rows.withColumn("_digest", digest)
        .select("*", block)
        .join(F.broadcast(bloom_df), "_block", "left")
    )
    might_match = F.expr(f"ifnull((_bits | {mask}) = _bits, false)")
    columns = list(map(quote_name, rows.columns))
    return joined_df.filter(might_match).select(columns), joined_df.filter(
        ~might_match
    ).select(columns)
