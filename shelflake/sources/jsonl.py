"""Reader for folders of JSON Lines files, with one flat object per line keyed by raw header names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.parsing import evaluate_once
from shelflake.functions.text import not_blank
from shelflake.session import materialize
from shelflake.sources.files import list_files, scan_files
from shelflake.sources.storage import open_folder

# Starting at the end of the previous match, skip strings and punctuation, then capture one unquoted number.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def parse_objects(lines: DataFrame) -> DataFrame:
    """Parse each line into a string map column, ``record``, which is null unless the line is exactly one JSON object.

    Numbers are quoted first, because the parser would normalize ``70.50`` to ``70.5``. The parser also ignores
    trailing content, so the line is parsed as an array that must end with a sentinel containing the line's hash.
    """
    sentinel = F.xxhash64("line").cast("string")
    quoted = F.regexp_replace("line", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, "array<map<string, string>>", {"allowSingleQuotes": "false"}
    )
    record = F.when(
        F.expr("try_element_at(get(parsed, 1), 'end')") == sentinel, F.get("parsed", 0)
    )
    return (
        lines.withColumn("parsed", evaluate_once(parsed))
        .withColumn("record", evaluate_once(record))
        .drop("parsed")
    )


class JsonFolder:
    """Source for the JSON Lines files under a folder, with the same interface as the CSV sources.

    ``files`` has object_key and headers, the distinct keys across the file's valid lines. ``broken_lines`` has
    object_key, line and copies (the occurrence count) for each malformed line. Both are computed in a single scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.folder = open_folder(spark, root)
        line_schemas = self._objects(
            list_files(spark, root).select("object_key")
        ).selectExpr(
            "object_key",
            "sort_array(map_keys(record)) AS keys",
            "if(record IS NULL, line, NULL) AS line",
        )
        line_schemas = materialize(
            line_schemas.groupBy(line_schemas.columns).agg(F.expr("count(*) AS copies"))
        )
        self.broken_lines = line_schemas.filter("line IS NOT NULL").select(
            "object_key", "line", "copies"
        )
        self.files = materialize(
            line_schemas.selectExpr("object_key", "explode_outer(keys) AS header")
            .groupBy("object_key")
            .agg(F.expr("sort_array(collect_set(header)) AS headers"))
        )

    def _objects(self, files: DataFrame) -> DataFrame:
        return parse_objects(
            scan_files(self.folder, files, "text", "line string", {}).filter(
                not_blank("line")
            )
        )

    def records(
        self, files: DataFrame, max_columns: int, *passthrough_columns: str
    ) -> DataFrame:
        """Return object_key and ``fields`` per valid line, ordered like its file's first ``max_columns`` headers."""
        file_headers = files.selectExpr(
            "object_key",
            *passthrough_columns,
            f"slice(headers, 1, {max_columns}) AS keys",
        )
        fields = (
            "transform(keys, key -> nullif(try_element_at(record, key), '')) AS fields"
        )
        return (
            self._objects(file_headers)
            .filter("record IS NOT NULL")
            .selectExpr("object_key", *passthrough_columns, fields)
        )
