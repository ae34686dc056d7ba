"""Deterministic stratified sampling with exact sample sizes.

Each row gets a pseudorandom sort key (``_ticket``), and the rows with the lowest keys in each stratum are selected.
The key hashes the seed, the row's values and its index among duplicates, so the sample does not depend on
partitioning or task retries. Only rows below a threshold are shuffled and ranked (Meng, "Scalable Simple Random
Sampling and Stratified Sampling", ICML 2013).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import row_digest
from shelflake.joins import (
    with_measured_join_hint,
    join_group_aggregates,
    prepare_lookup,
)
from shelflake.operators.ranking import with_row_number
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import materialize, task_slots

_COPIES_PER_BLOCK = 50_000


def _ticket(seed: int, duplicate_index: str) -> Column:
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, _row, {duplicate_index}), 11) / pow(2, 53)"
    )


def _sample_extra_copies(df: DataFrame, seed: int) -> DataFrame:
    """Return below-threshold sort keys for occurrences after the first, generated in blocks to avoid skew."""
    return (
        df.groupBy("_row", "_threshold")
        .agg(F.expr("count(*) AS copies"))
        .filter("copies > 1")
        .withColumn(
            "first",
            F.expr(f"explode_outer(sequence(2L, copies, {_COPIES_PER_BLOCK}L))"),
        )
        .repartition(task_slots(df.sparkSession))
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(first, least(first + {_COPIES_PER_BLOCK - 1}, copies)))"
            ),
        )
        .withColumn("_ticket", _ticket(seed, "copy"))
        .filter("_ticket < _threshold")
        .select("_row", "_ticket")
    )


def _sample_below_threshold(df: DataFrame, seed: int) -> DataFrame:
    """Return each occurrence of a row whose sort key, ``_ticket``, is below its ``_threshold``."""
    duplicates = materialize(_sample_extra_copies(df, seed))
    duplicate_hashes = prepare_lookup(
        duplicates.selectExpr("_row", "true AS _repeated").distinct()
    )
    candidates = materialize(
        df.withColumn("_ticket", _ticket(seed, "1L"))
        .join(duplicate_hashes, "_row", "left")
        .filter("_ticket < _threshold OR _repeated")
        .distinct()
    )
    return candidates.filter("_ticket < _threshold").unionByName(
        duplicates.join(with_measured_join_hint(candidates.drop("_ticket")), "_row")
    )


def stratified_sample(
    df: DataFrame,
    by: Sequence[str] = PARTITION_COLUMNS,
    one_in: int = 100,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in)`` rows from each stratum and add their sampling ``weight``.

    The threshold is ``margin`` standard deviations above a stratum's target sample size. If a stratum still has
    too few candidates, sampling is retried with a wider margin, so the margin never affects which rows are selected.
    """
    sizes = df.groupBy(*by).agg(F.expr("count(*) AS _size"))
    strata = materialize(
        sizes.selectExpr("*", f"(_size + {one_in - 1}) DIV {one_in} AS _quota")
    )
    target_count = strata.selectExpr("coalesce(sum(_quota), 0)").first()[0]
    rows = join_group_aggregates(
        df.withColumn("_row", row_digest(*df.columns)),
        with_measured_join_hint(strata),
        by,
    )
    while True:
        threshold = F.expr(
            f"(_quota + {margin} * (sqrt(_quota) + {margin} / 2)) / _size"
        )
        candidates = _sample_below_threshold(
            rows.withColumn("_threshold", threshold), seed
        )
        sample = with_row_number(candidates, by, ["_ticket", "_row"]).filter(
            "position <= _quota"
        )
        if sample.count() == target_count:
            return sample.select(*df.columns, F.expr("_size / _quota AS weight"))
        margin = 2 * margin + 1
