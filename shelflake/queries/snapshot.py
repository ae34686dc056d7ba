"""A data lake snapshot and a temporary workspace for running jobs against it.

A snapshot is a directory of Parquet tables:

- ``silver_sales``: the silver table;
- ``bronze_objects`` and ``json_exports``: raw files as object_key, modified_at and content;
- ``landing_files``: deliveries as upload_id, file_name, arrived_at and content;
- ``bronze_deletions``: requests to delete a bronze object, as deletion_id, object_key and deleted_at;
- ``header_aliases``: accepted headers as header and column_name;
- ``product_catalog`` and ``store_directory``: master data from the serving database.

The snapshot is read-only. Any files, tables or database that a job needs are restored into the workspace.
"""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators.normalize import LoadRules
from shelflake.plans.landing import delivery_path
from shelflake.schema import PARTITION_COLUMNS, SILVER_SCHEMA
from shelflake.session import is_local, scratch_path, repartition_if_few_splits
from shelflake.sources.catalog import (
    create_namespace,
    register_parquet,
    full_table_scan,
)
from shelflake.sources.csv import CsvContents
from shelflake.sources.files import write_files
from shelflake.sources.jdbc import Database
from shelflake.sources.tables import materialize_table
from shelflake.streaming.inputs import DELIVERY_SCHEMA, parquet_stream

# Aliases are configuration embedded in the query plan, so their number must be bounded.
MAX_ALIASES = 100_000


class Snapshot:
    """The snapshot in ``data_dir``, with a new namespace and directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def path(self, table: str) -> str:
        """Return the Parquet path of a snapshot table."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a snapshot table."""
        return self.spark.read.parquet(self.path(table))

    @cached_property
    def sales(self) -> DataFrame:
        """The snapshot's silver sales table."""
        return self.spark.read.schema(SILVER_SCHEMA).parquet(self.path("silver_sales"))

    def rules(self, lenient: bool = False) -> LoadRules:
        """Build load rules from the snapshot's header aliases."""
        aliases = (
            self.read("header_aliases")
            .select("header", "column_name")
            .limit(MAX_ALIASES + 1)
            .collect()
        )
        if len(aliases) > MAX_ALIASES:
            raise ValueError(f"There are more than {MAX_ALIASES} header aliases.")
        return LoadRules(aliases=dict(aliases), lenient=lenient)

    def bronze(self) -> CsvContents:
        """Read the bronze objects directly from the snapshot, without restoring them as files."""
        return CsvContents(repartition_if_few_splits(self.read("bronze_objects")))

    def delivery_stream(self) -> DataFrame:
        """Read the deliveries as a streaming DataFrame."""
        return parquet_stream(self.spark, self.path("landing_files"), DELIVERY_SCHEMA)

    @cached_property
    def folder(self) -> str:
        """The workspace's root directory."""
        return scratch_path(self.spark, "workspace")

    @cached_property
    def namespace(self) -> str:
        """The workspace's namespace, created on first access."""
        name = f"shelflake_{uuid.uuid4().hex}"
        create_namespace(self.spark, name, f"{self.folder}/tables")
        return name

    def name(self, table: str) -> str:
        """Return the qualified name of a workspace table."""
        return f"{self.namespace}.{table}"

    def stored(self, table: str) -> DataFrame:
        """Read a workspace table."""
        return full_table_scan(self.spark, self.name(table))

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a workspace table with ``df`` and read it back."""
        return materialize_table(df, self.name(table))

    def register(self, table: str, name: str | None = None) -> str:
        """Register a snapshot table in the workspace for read-only jobs and return its qualified name."""
        qualified_name = self.name(name or table)
        register_parquet(self.spark, qualified_name, self.path(table))
        return qualified_name

    def restore_silver(self) -> str:
        """Copy the silver rows into the partitioned table ``sales`` and return its qualified name."""
        materialize_table(self.sales, self.name("sales"), PARTITION_COLUMNS)
        return self.name("sales")

    def restore_files(self, table: str = "bronze_objects") -> str:
        """Write a table's raw files to the workspace under their object keys and return the directory."""
        write_files(self.read(table), f"{self.folder}/{table}")
        return f"{self.folder}/{table}"

    def restore_landing(self) -> str:
        """Write the deliveries to a landing directory and return its path, skipping any without a valid file name."""
        deliveries_df = self.read("landing_files").filter(
            "file_name NOT IN ('', '.', '..')"
        )
        write_files(
            deliveries_df.withColumn("object_key", delivery_path()),
            f"{self.folder}/landing",
        )
        return f"{self.folder}/landing"

    @property
    def has_database(self) -> bool:
        """Whether there is a serving database that every task can reach."""
        return is_local(self.spark) or bool(
            self.spark.conf.get("spark.shelflake.serving.url", None)
        )

    @cached_property
    def database(self) -> Database:
        """The database named by ``spark.shelflake.serving.url``, ``.user`` and ``.password``.

        A local session may leave these unset, and gets a new Derby database inside its own process.
        """
        url, user, password = (
            self.spark.conf.get(f"spark.shelflake.serving.{name}", None)
            for name in ("url", "user", "password")
        )
        if url:
            return Database(url, user, password)
        if not self.has_database:
            raise RuntimeError(
                "Set spark.shelflake.serving.url to a database that every executor can reach."
            )
        # Disable predicate pushdown because Derby stores strings as CLOBs, which it cannot compare.
        return Database(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            options={"pushDownPredicate": "false"},
        )
