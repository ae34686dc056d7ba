"""Read many CSV files with different headers in a single pass.

Spark matches columns across files by position, which silently swaps values when layouts differ,
and one scan per layout makes the plan grow with the number of senders. Headers and data are therefore
read separately: one row per file holds its headers, one row per data line holds its fields by
position, and per-file metadata is propagated to each line.

Expected format: UTF-8 with an optional byte-order mark, comma-separated, RFC 4180 quoting, one record
per line. Blank lines are skipped. The first line is the header and every later one is a data line,
even a footer or a repeated header. Values are not trimmed; empty and missing fields are null.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.parsing import evaluate_once
from shelflake.functions.text import csv_headers, data_lines, first_line
from shelflake.session import has_few_splits, materialize_with_metrics, task_slots
from shelflake.sources.files import flat_map_files, list_files, scan_files
from shelflake.sources.storage import open_folder

_CSV_OPTIONS = {"escape": '"'}
_LINES_PER_RUN = 1000


def _field_names(num_fields: int) -> list[str]:
    return [f"_{position}" for position in range(num_fields)]


def _text_schema(num_fields: int) -> str:
    return ", ".join(f"{name} string" for name in _field_names(num_fields))


def _parse_lines(lines: DataFrame, num_fields: int) -> DataFrame:
    record = evaluate_once(F.from_csv("line", _text_schema(num_fields), _CSV_OPTIONS))
    return lines.withColumn("record", record).select("*", "record.*").drop("record")


def _fields_to_array(parsed_df: DataFrame, num_fields: int) -> DataFrame:
    names = ", ".join(_field_names(num_fields))
    return parsed_df.selectExpr(f"* EXCEPT ({names})", f"array({names}) AS fields")


def split_lines(lines: DataFrame, num_fields: int) -> DataFrame:
    """Add a ``fields`` array with the first ``num_fields`` CSV fields of ``line``."""
    return _fields_to_array(_parse_lines(lines, num_fields), num_fields)


class CsvSource(ABC):
    """A set of CSV files. ``files`` has the columns object_key and headers (null for a file with no lines).

    The methods accept ``files``, optionally filtered or with extra columns, and copy ``passthrough_cols``
    to every line of the selected files.
    """

    files: DataFrame

    @abstractmethod
    def lines(self, files: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return object_key and the raw text (``line``) of every data line."""

    @abstractmethod
    def records(
        self, files: DataFrame, num_fields: int, *passthrough_cols: str
    ) -> DataFrame:
        """Return object_key and ``fields``, the first ``num_fields`` fields of every data line."""


class CsvFolder(CsvSource):
    """A CSV source backed by the files under a directory, with or without an extension.

    ``batch`` restricts it to files already opened (object_key, first_line). Its keys are collected to the driver,
    so callers with many files should use bounded batches. Without ``batch``, ``size_bytes`` is the directory's size.
    """

    def __init__(self, spark: SparkSession, root: str, batch: DataFrame | None = None):
        self.folder = folder = open_folder(spark, root)
        headers = csv_headers("first_line").alias("headers")
        if batch is None:
            first_lines = flat_map_files(
                list_files(spark, root).select("object_key", "size_bytes"),
                lambda key, size: [(key, size, folder.first_line(key))],
                "object_key string, size_bytes long, first_line string",
            )
            files, (size,) = materialize_with_metrics(
                first_lines.select("object_key", "size_bytes", headers),
                "sum(size_bytes)",
            )
            self.files = files.drop("size_bytes")
            self.size_bytes = size
            self._keys = None
        else:
            self.files = batch.select("object_key", headers)
            self.size_bytes = None
            self._keys = [key for (key,) in batch.select("object_key").collect()]

    def lines(self, files: DataFrame, *passthrough_cols: str) -> DataFrame:
        # With a newline delimiter and no quoting, the CSV reader acts as a text reader that skips the header.
        options = {"header": True, "sep": "\n", "quote": ""}
        selected_files = files.select("object_key", *passthrough_cols)
        lines_df = scan_files(
            self.folder, selected_files, "csv", "line string", options, keys=self._keys
        )
        return lines_df.select("object_key", *passthrough_cols, "line")

    def records(
        self, files: DataFrame, num_fields: int, *passthrough_cols: str
    ) -> DataFrame:
        # Declare one extra, unused column so that the reader selects fields by position instead of
        # treating lines with too few or too many fields as malformed records.
        parsed_df = scan_files(
            self.folder,
            files.select("object_key", *passthrough_cols),
            "csv",
            _text_schema(num_fields + 1),
            {"header": True, **_CSV_OPTIONS},
            lambda lines: _parse_lines(lines, num_fields + 1).drop("line"),
            self._keys,
        )
        return _fields_to_array(parsed_df, num_fields).select(
            "object_key", *passthrough_cols, "fields"
        )


class CsvContents(CsvSource):
    """A CSV source backed by a DataFrame with one file per row: object_key and the whole file as ``content``.

    Each row is read by one task. A single file can skew a small input, so its lines are repartitioned in
    chunks before parsing. Large inputs are not dominated by any one file and are not shuffled.
    """

    def __init__(self, objects: DataFrame):
        first_lines = objects.withColumn(
            "header_line", evaluate_once(first_line("content"))
        )
        self.files = first_lines.withColumn("headers", csv_headers("header_line")).drop(
            "header_line"
        )
        self._deal_out = not objects.isStreaming and has_few_splits(objects)

    def lines(self, files: DataFrame, *passthrough_cols: str) -> DataFrame:
        return files.select(
            "object_key",
            *passthrough_cols,
            F.explode(data_lines("content")).alias("line"),
        )

    def records(
        self, files: DataFrame, num_fields: int, *passthrough_cols: str
    ) -> DataFrame:
        lines = files.select(
            "object_key",
            *passthrough_cols,
            F.posexplode(data_lines("content")).alias("number", "line"),
        )
        if self._deal_out:
            chunk_id = F.expr(f"number DIV {_LINES_PER_RUN}")
            lines = lines.repartition(
                task_slots(files.sparkSession), "object_key", chunk_id
            )
        return split_lines(lines, num_fields).drop("number", "line")


def max_column_count(source: CsvSource) -> int:
    """Return the largest column count of any file, with a minimum of 1."""
    return source.files.selectExpr("max(array_size(headers))").first()[0] or 1


def csv_scan(source: CsvSource) -> DataFrame:
    """Read every data line as object_key, its file's ``headers``, and ``fields`` with one string per header."""
    records = source.records(source.files, max_column_count(source), "headers")
    return records.withColumn("fields", F.expr("slice(fields, 1, array_size(headers))"))
