"""Session settings for a transactional table catalog on an S3-compatible object store."""

from shelflake.sources.catalog import format_setting_key

# Config key for the name of the catalog that stores the lake's tables.
LAKE_CATALOG_SETTING = "spark.shelflake.catalog"


def lakehouse_catalog(
    name: str,
    uri: str,
    endpoint: str | None = None,
    region: str = "us-east-1",
    warehouse: str | None = None,
) -> dict[str, str]:
    """Return the Spark config that registers the Iceberg REST catalog at ``uri`` as ``name`` in a new session.

    Jobs given a table name like ``<name>.silver.sales`` then create Iceberg tables in this catalog and read
    bronze data from ``s3a://`` paths. ``endpoint`` points both Iceberg and S3A at a self-hosted object store.
    Credentials come from the standard AWS provider chain and are never stored in the config. The Iceberg runtime
    and ``hadoop-aws`` must be on the classpath.
    """
    catalog_prefix = f"spark.sql.catalog.{name}"
    conf = {
        LAKE_CATALOG_SETTING: name,
        format_setting_key(name): "iceberg",
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        catalog_prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{catalog_prefix}.type": "rest",
        f"{catalog_prefix}.uri": uri,
        f"{catalog_prefix}.io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
        f"{catalog_prefix}.client.region": region,
        "spark.hadoop.fs.s3a.endpoint.region": region,
    }
    if warehouse:
        conf[f"{catalog_prefix}.warehouse"] = warehouse
    if endpoint:
        conf |= {
            f"{catalog_prefix}.s3.endpoint": endpoint,
            f"{catalog_prefix}.s3.path-style-access": "true",
            "spark.hadoop.fs.s3a.endpoint": endpoint,
            "spark.hadoop.fs.s3a.path.style.access": "true",
        }
    return conf
