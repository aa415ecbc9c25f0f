"""Reading the raw inputs of the study.

The raw results arrive as a header CSV (as exported by the results provider)
or as columnar files with the same text columns. Column names are matched
without regard to case and normalised to lower case; values are never
changed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the raw results file, in file order.
EVENT_COLUMNS = ("id", "name", "sex", "age", "height", "weight", "team", "noc", "games",
                 "year", "season", "city", "sport", "event", "medal")
# Columns of the committee-code dimension.
NOC_COLUMNS = ("noc", "region", "notes")
# Columns of the edition-host dimension.
HOST_COLUMNS = ("game", "host_city", "host_country")
# Columns of the medal revision feed.
REVISION_COLUMNS = ("revision_id", "id", "games", "event", "medal_before", "medal_after",
                    "decided_at", "received_at", "reason")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of input ``name`` inside ``folder``: ``<folder>/<name>.<fmt>``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, path: str, fmt: str = "parquet",
                infer_types: bool = False) -> DataFrame:
    """Read one input file or folder with lower-cased column names.

    CSV is read with a header, with doubled quotes as the escape inside quoted
    fields (so ``"Al ""Bo"", Jr."`` is one value), and as text unless
    ``infer_types`` asks Spark to infer column types (one extra pass).
    """
    if fmt == "csv":
        df = spark.read.csv(path, header=True, escape='"', inferSchema=infer_types)
    else:
        df = spark.read.format(fmt).load(path)
    return df.toDF(*[c.lower() for c in df.columns])


def as_text(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Select ``columns`` in order, as strings; extra source columns are left out."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_events(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The raw results: 15 text columns, one row per input row."""
    return as_text(read_source(spark, table_path(folder, "athlete_events", fmt), fmt), EVENT_COLUMNS)


def read_noc_regions(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The committee-code dimension as text: noc, region, notes."""
    return as_text(read_source(spark, table_path(folder, "noc_regions", fmt), fmt), NOC_COLUMNS)


def read_host_games(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The edition-host dimension: game, host_city, host_country."""
    return read_source(spark, table_path(folder, "host_games", fmt), fmt,
                       infer_types=True).select(*HOST_COLUMNS)


def read_medal_revisions(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The medal revision feed with its timestamps."""
    df = read_source(spark, table_path(folder, "medal_revisions", fmt), fmt, infer_types=True)
    return df.select(
        F.col("revision_id").cast("bigint").alias("revision_id"),
        *[F.col(c).cast("string").alias(c) for c in ("id", "games", "event", "medal_before", "medal_after")],
        F.col("decided_at").cast("timestamp").alias("decided_at"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("reason").cast("string").alias("reason"),
    )
