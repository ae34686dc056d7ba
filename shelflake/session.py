"""Spark session setup, temporary config overrides and the shared scratch directory."""

import logging
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

T = TypeVar("T")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}
_TUNING = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which the widest load projections would otherwise exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Opening a local file is nearly free. With Spark's default open cost, the largest files all end up in one task.
_LOCAL_TUNING = {"spark.sql.files.openCostInBytes": "32k"}
_ACTIONS_AT_ONCE = 16
_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}

# Target input size for tasks that hold rows in memory, where they take up to 30x their compressed size.
TASK_BYTES = 16 << 20
TASK_ROWS = 250_000
_FILES_PER_TASK = 512

_settings_lock = threading.Lock()
# Maps (session, key) to the original value, followed by the override from each active context.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session, preserving the cluster's SQL settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("shelflake").config(
        map={**_STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _missing_tuning_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        log.warning(
            "Java cannot name local folders after Cyrillic chains in this locale; start it with LANG=C.UTF-8."
        )
    return spark


def _missing_tuning_defaults(
    spark: SparkSession, others: Mapping[str, str]
) -> dict[str, str]:
    defaults = {**_TUNING, **(_LOCAL_TUNING if is_local(spark) else {}), **others}
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def with_tuning_defaults(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply the tuning defaults of ``build_session`` for any keys the session has not set."""
    return settings(spark, _missing_tuning_defaults(spark, {}))


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``64m`` in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]


def _cap_byte_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> AbstractContextManager:
    return settings(
        spark,
        {
            key: min(limit, get_setting_bytes(spark, key))
            for key, limit in limits.items()
        },
    )


def with_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap scan partitions at ``TASK_BYTES``, whether they split large files or combine small ones."""
    limits = {
        "maxPartitionBytes": TASK_BYTES,
        "openCostInBytes": TASK_BYTES // _FILES_PER_TASK,
    }
    return _cap_byte_settings(
        spark, {f"spark.sql.files.{name}": size for name, size in limits.items()}
    )


def estimate_task_count(rows: int = 0, size_bytes: int = 0) -> int:
    """Return the number of tasks needed to keep each within ``TASK_ROWS`` and ``TASK_BYTES``."""
    return math.ceil(max(rows / TASK_ROWS, size_bytes / TASK_BYTES, 1))


@contextmanager
def small_tasks(spark: SparkSession, tasks: int, growth: int = 1) -> Iterator[None]:
    """Extend ``with_small_splits`` to shuffles: use at least ``tasks`` partitions, coalesced only up to ``TASK_BYTES``.

    By default, tasks grow with the data until their hash tables and sorts spill. For tasks that expand
    their input rows, the target partition size is divided by the ``growth`` factor.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": max(
            tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    }
    aqe_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES // growth
    }
    with with_small_splits(spark), settings(spark, shuffle_conf), _cap_byte_settings(
        spark, aqe_limits
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts may overlap across threads; the last one to exit restores the original value.
    """
    block = object()
    try:
        with _settings_lock:
            for key, value in values.items():
                _active_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[block] = str(value)
                spark.conf.set(key, str(value))
        yield
    finally:
        with _settings_lock:
            for key in values:
                _remove_override(spark, key, block)


def _remove_override(spark: SparkSession, key: str, block: object) -> None:
    overrides = _active_overrides.get((spark, key), {})
    if overrides.pop(block, None) is None:
        return
    *_, value = overrides.values()
    if len(overrides) == 1:
        del _active_overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def in_own_session(
    rows: DataFrame, values: Mapping[str, object]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session with additional settings, isolated from other threads."""
    spark = rows.sparkSession
    session = spark.newSession()
    view = f"rows_{uuid.uuid4().hex}"
    for key, value in [
        *_get_session_settings(spark).items() - _get_session_settings(session).items(),
        *values.items(),
    ]:
        session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    rows.createGlobalTempView(view)
    try:
        yield session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _get_session_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's SQL and Hadoop settings. ``conf.getAll`` would make several JVM calls per entry."""
    entries = spark._jsparkSession.conf().getAll()
    keys, values = (
        it.mkString("\0").split("\0")
        for it in (entries.keysIterator(), entries.valuesIterator())
    )
    return {
        key: value
        for key, value in zip(keys, values, strict=True)
        if not re.match(r"spark\.(?!sql\.)", key)
    }


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Settings are session-wide, so the actions must not require conflicting values.
    """
    with ThreadPoolExecutor(_ACTIONS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_slots(spark: SparkSession) -> int:
    """Return the target parallelism. Clusters get a lower bound because executors may not have started yet."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan fits in a single wave of tasks, so that the slowest task determines its runtime."""
    return df.rdd.getNumPartitions() <= task_slots(df.sparkSession)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly if it has few splits; otherwise return it unchanged."""
    return df.repartition(task_slots(df.sparkSession)) if has_few_splits(df) else df


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="shelflake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory, so that it survives executor loss."""
    scratch_root(df.sparkSession)
    with with_tuning_defaults(df.sparkSession):
        return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and compute integer SQL aggregates in the same pass. Null results are returned as 0.

    The metrics are collected in the final stage, where Spark counts each partition once even if its task is retried.
    """
    observed_df = df.observe(
        "totals", *(F.expr(f"{expr} AS total_{i}") for i, expr in enumerate(agg_exprs))
    )
    materialized_df = materialize(observed_df)
    # An ``Observation`` would wait for a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return materialized_df, [metrics.get(i) or 0 for i in range(len(agg_exprs))]


class Staged:
    """A DataFrame written as Parquet to a new ``path`` in the shared scratch directory and read back as ``rows``."""

    def __init__(
        self, df: DataFrame, label: str = "step", partition_by: Sequence[str] = ()
    ):
        self._spark = spark = df.sparkSession
        self.path = scratch_path(spark, label)
        with with_tuning_defaults(spark):
            df.write.parquet(self.path, partitionBy=list(partition_by) or None)
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the staged files. Call this only when ``rows`` will not be read again."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet instead of a checkpoint, for large data and iterative state.

    A checkpoint is uncompressed and inherits its plan's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and planning stalls. Reading Parquet resets it to the actual size.
    """
    return Staged(df).rows


def iterate_until(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` returns true, keeping only the latest state in the shared scratch directory."""
    state = Staged(start)
    while not is_done(state.rows):
        previous, state = state, Staged(step(state.rows))
        previous.discard()
    return state.rows
