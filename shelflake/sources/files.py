"""Distributed file operations on DataFrames: listing, scanning, hashing, copying and writing."""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake.functions.text import not_blank
from shelflake.joins import (
    broadcast_limit,
    join_group_aggregates,
    with_join_hint,
    total_bytes,
)
from shelflake.session import materialize_with_metrics, settings, task_slots
from shelflake.sources.storage import Folder, open_folder

FINGERPRINT_BLOCK_BYTES = 256 << 20

# Spark's readers skip names that start with "_" or ".", and Hadoop cannot open a name with a colon.
_HIDDEN_PATH_PATTERN = r"(?:^|/)[_.]|:"

# When each row holds a whole file, Spark's default batch of 4,096 rows can exceed a task's memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": 32}

RowVisitor = Callable[..., Iterable[tuple]]


def flat_map_files(
    files: DataFrame, func: RowVisitor, schema: str, batch_rows: int = 10_000
) -> DataFrame:
    """Repartition ``files`` across the cluster and flat-map each row with ``func(*row)``."""
    return _flat_map(
        files.repartition(task_slots(files.sparkSession)), func, schema, batch_rows
    )


def _flat_map(
    df: DataFrame, func: RowVisitor, schema: str, batch_rows: int = 10_000
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches):
        inputs = (row.values() for batch in batches for row in batch.to_pylist())
        outputs = (output for row in inputs for output in func(*row))
        while rows := list(islice(outputs, batch_rows)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def list_files(spark: SparkSession, root: str, fan_out_levels: int = 2) -> DataFrame:
    """Recursively list all files under ``root``, including empty ones: object_key, size_bytes, modified_ns.

    The top ``fan_out_levels`` directory levels (year and month in bronze) are distributed across tasks, which
    list their subtrees and emit the results in batches, so no single process holds the whole listing.
    """
    folder = open_folder(spark, root)
    schema = "object_key string, size_bytes long, modified_ns long"

    def make_lister(recursive: bool):
        return lambda key, size, mtime: (
            folder.entries(key, recursive) if size is None else [(key, size, mtime)]
        )

    # An RDD-backed DataFrame has no size estimate, so Spark never broadcasts the listing before measuring it.
    root_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("", None, None)], 1), schema
    )
    entries = _flat_map(root_df, make_lister(fan_out_levels == 0), schema)
    for level in range(1, fan_out_levels + 1):
        entries = flat_map_files(entries, make_lister(level == fan_out_levels), schema)
    return entries


def bronze_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List the objects in the bronze store: object_key, full uri and size_bytes."""
    uri = F.concat(F.lit(open_folder(spark, root).uri + "/"), "object_key")
    return list_files(spark, root).select("object_key", uri.alias("uri"), "size_bytes")


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit path listing to one task per slot, instead of Spark's default of one per path."""
    return settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": task_slots(spark)},
    )


def scan_files(
    folder: Folder,
    files: DataFrame,
    file_format: str,
    schema: str,
    options: dict[str, object],
    parse_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Read the records in ``files``, each joined with its file's object_key and metadata columns.

    Spark's native reader scans the whole directory, or only ``keys`` if given, and splits large files across tasks.
    Files that it skips because of their names are fetched separately and converted to ``schema`` by ``parse_lines``.
    """
    spark = files.sparkSession
    flagged_files = files.withColumn(
        "_hidden", F.col("object_key").rlike(_HIDDEN_PATH_PATTERN)
    )
    files, (metadata_bytes, n_hidden) = materialize_with_metrics(
        flagged_files, total_bytes(files), "count_if(_hidden)"
    )
    if keys is None:
        paths = [folder.uri] if folder.exists() else []
    else:
        paths = [
            f"{folder.uri}/{key}"
            for key in keys
            if not re.search(_HIDDEN_PATH_PATTERN, key)
        ]
    with batched_listing(spark):
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        reader = (
            spark.read.format(file_format)
            .schema(schema)
            .options(recursiveFileLookup=True, **options)
        )
        raw_df = _load_paths(spark, reader, escaped_paths)
    key_expr = f"substr(url_decode(replace(_metadata.file_path, '+', '%2B')), {len(folder.uri) + 2})"
    keyed_df = raw_df.where("NOT contains(_metadata.file_name, ':')").selectExpr(
        f"{key_expr} AS object_key", "*"
    )
    records = _join_file_metadata(
        keyed_df, files.where("NOT _hidden").drop("_hidden"), metadata_bytes
    )
    if not n_hidden:
        return records
    hidden_files = files.where("_hidden").drop("_hidden")
    return records.unionByName(
        parse_lines(_fetch_lines(folder, hidden_files, bool(options.get("header"))))
    )


def _load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Load ``paths`` like ``reader.load``, but without making one JVM call per path."""
    if not paths:
        return reader.load(paths)
    java_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(paths)
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


def _join_file_metadata(
    df: DataFrame, files: DataFrame, metadata_bytes: int
) -> DataFrame:
    """Join each row with its file's metadata. ``metadata_bytes`` is the size of the ``files`` DataFrame.

    Many files differ only in their key. If ``files`` is too large to broadcast, try broadcasting the deduplicated
    layouts and a mapping from key to layout ID instead, which often still avoids shuffling and sorting ``df``.
    """
    limit = broadcast_limit(df.sparkSession)
    metadata_cols = files.drop("object_key").columns
    if metadata_cols and metadata_bytes > limit > 0:
        layouts = (
            files.select(metadata_cols)
            .distinct()
            .withColumn("_layout", F.monotonically_increasing_id())
        )
        layouts, (layouts_bytes,) = materialize_with_metrics(
            layouts, total_bytes(layouts)
        )
        layout_ids = join_group_aggregates(
            files, with_join_hint(layouts, layouts_bytes), metadata_cols
        ).select("object_key", "_layout")
        layout_ids, (layout_ids_bytes,) = materialize_with_metrics(
            layout_ids, total_bytes(layout_ids)
        )
        if max(layouts_bytes, layout_ids_bytes) <= limit:
            return (
                df.join(F.broadcast(layout_ids), "object_key")
                .join(F.broadcast(layouts), "_layout")
                .drop("_layout")
            )
    return df.join(with_join_hint(files, metadata_bytes), "object_key")


def _fetch_lines(folder: Folder, files: DataFrame, skip_header: bool) -> DataFrame:
    """Read the non-blank lines of ``files``. Python only fetches text blocks; Spark splits them into lines."""
    files = files.selectExpr("object_key", "* EXCEPT (object_key)")
    blocks = flat_map_files(
        files,
        lambda key, *metadata: (
            (key, *metadata, block) for block in folder.text_blocks(key, skip_header)
        ),
        f"{files.schema.toDDL()}, block string",
        batch_rows=8,
    )
    return blocks.select(
        *files.columns, F.explode(F.split("block", "\n")).alias("line")
    ).where(not_blank("line"))


def compute_checksums(folder: Folder, files: DataFrame) -> DataFrame:
    """Return each file's object_key, size_bytes and standard SHA-256 checksum, as other tools would compute it."""

    def hash_file(key):
        digest, size = hashlib.sha256(), 0
        for chunk in folder.chunks(key):
            digest.update(chunk)
            size += len(chunk)
        yield key, size, digest.hexdigest()

    return flat_map_files(
        files.select("object_key"),
        hash_file,
        "object_key string, size_bytes long, sha256 string",
    )


def add_fingerprints(
    folder: Folder, files: DataFrame, block_bytes: int = FINGERPRINT_BLOCK_BYTES
) -> DataFrame:
    """Add a content ``fingerprint`` and ``first_line`` to ``files``, which must have object_key and size_bytes.

    Blocks are hashed independently, so large files are split across tasks. Both columns are null if size_bytes is null.
    """

    def hash_block(offset, key, *metadata):
        if offset is None:
            yield offset, key, *metadata, None, None
            return
        digest = hashlib.sha256()
        for chunk in folder.chunks(key, offset, block_bytes):
            digest.update(chunk)
        yield offset, key, *metadata, digest.hexdigest(), (
            None if offset else folder.first_line(key)
        )

    offsets_expr = f"explode_outer(sequence(0L, size_bytes - sign(size_bytes)::long, {block_bytes}L)) AS start"
    offsets = files.selectExpr(offsets_expr, "object_key", "* EXCEPT (object_key)")
    blocks = flat_map_files(
        offsets, hash_block, f"{offsets.schema.toDDL()}, digest string, line string"
    )
    sorted_digests = "sort_array(collect_list(struct(start, digest))).digest"
    return blocks.groupBy(files.columns).agg(
        F.expr(
            f"if(size_bytes IS NULL, NULL, sha2(array_join({sorted_digests}, ''), 256)) AS fingerprint"
        ),
        F.expr("max(line) AS first_line"),
    )


def list_files_with_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``: object_key, modified_at, size_bytes and fingerprint."""
    return add_fingerprints(
        open_folder(spark, root), list_files(spark, root)
    ).selectExpr(
        "object_key",
        "timestamp_micros(modified_ns DIV 1000) AS modified_at",
        "size_bytes",
        "fingerprint",
    )


def _for_each_row(df: DataFrame, func: Callable[..., None]) -> None:
    _flat_map(df, lambda *row: func(*row) or (), "done boolean").write.save(
        format="noop", mode="append"
    )


def copy_files(source: Folder, target: Folder, key_mapping: DataFrame) -> None:
    """Copy each ``source_key`` to its ``object_key`` byte for byte.

    Targets that already have identical content are skipped, so that they do not appear modified.
    """

    def copy_file(source_key, target_key):
        same_size = source.size(source_key) == target.size(target_key)
        if same_size and all(
            src == dst
            for src, dst in zip(source.chunks(source_key), target.chunks(target_key))
        ):
            return
        with target.create(target_key) as file:
            for chunk in source.chunks(source_key):
                file.write(chunk)

    target.filesystem.create_dir(target.path)
    _for_each_row(
        key_mapping.select("source_key", "object_key").repartition(
            task_slots(key_mapping.sparkSession)
        ),
        copy_file,
    )


def write_files(objects: DataFrame, root: str) -> None:
    """Write each row's ``content`` to a file at its ``object_key``. ``root`` is created even if there are no rows."""
    spark = objects.sparkSession
    folder = open_folder(spark, root)
    folder.filesystem.create_dir(folder.path)

    def write_file(key, content):
        with folder.create(key) as file:
            file.write(content)

    # Hash-partition by key, since round-robin repartitioning would first sort all the file contents.
    partitioned_df = objects.selectExpr("object_key", "binary(content)").repartition(
        task_slots(spark), "object_key"
    )
    with settings(spark, _SMALL_BATCH_SETTINGS):
        _for_each_row(partitioned_df, write_file)
