"""Exact duplicate detection that avoids shuffling most unique rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.text import quote_name
from shelflake.joins import split_by_bloom_filter
from shelflake.session import materialize_to_scratch, small_tasks, estimate_task_count


def count_distinct_rows(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row of a scan with its occurrence count in ``copies``.

    The first pass shuffles only row hashes. Candidate duplicates are then compared on all columns and
    rebalanced by ``partition_by``, if given. The remaining rows are not shuffled.
    """
    columns = list(map(quote_name, df.columns))
    row_hash = F.xxhash64(*columns)
    with small_tasks(df.sparkSession, estimate_task_count(df.count())):
        duplicate_hashes = (
            df.groupBy(row_hash.alias("digest"))
            .count()
            .filter("count > 1")
            .select("digest")
        )
        candidates, unique_rows = split_by_bloom_filter(df, row_hash, duplicate_hashes)
        counts = candidates.groupBy(*columns).agg(F.expr("count(*) AS copies"))
        counts = materialize_to_scratch(
            counts.hint("rebalance", *partition_by) if partition_by else counts
        )
    return unique_rows.selectExpr("*", "1L AS copies").union(counts)
