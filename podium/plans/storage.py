"""Loading, storing and exporting the study's tables.

These functions write through a :class:`podium.sources.catalog.Workspace`,
which keeps each run's files in a fresh folder and re-points catalog entries
when a table is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from podium.functions.columns import lenient_int
from podium.plans.fact import DEFAULT_OVERRIDES, FACT_SCHEMA, build_fact, override_region, with_fact
from podium.sources import raw
from podium.sources.catalog import Workspace


def register_raw(ws: Workspace, name: str, path: str, fmt: str = "parquet",
                 columns: Sequence[str] = (), infer_types: bool = False) -> DataFrame:
    """Register a raw input file as table ``name``, replacing an earlier load.

    The table reads the file in place. A CSV is read with its header, doubled
    quotes as escape, and as text unless ``infer_types``; columns are returned
    with lower-case names.
    """
    if fmt == "csv":
        options = {"header": "true", "escape": '"', "inferSchema": str(infer_types).lower()}
        schema = None
        if columns and not infer_types:
            header = raw.read_source(ws.spark, path, "csv").columns
            schema = StructType([StructField(c, StringType()) for c in header])
        ws.register(name, path, fmt="csv", schema=schema, **options)
    else:
        ws.register(name, path, fmt=fmt)
    table = ws.table(name)
    return table.toDF(*[c.lower() for c in table.columns])


def load_athlete_events(ws: Workspace, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw results as an all-text table with lower-case column names."""
    return raw.as_text(register_raw(ws, "athlete_events", path, fmt, raw.EVENT_COLUMNS), raw.EVENT_COLUMNS)


def load_noc_regions(ws: Workspace, path: str, fmt: str = "parquet") -> DataFrame:
    return raw.as_text(register_raw(ws, "noc_regions", path, fmt, raw.NOC_COLUMNS), raw.NOC_COLUMNS)


def load_host_games(ws: Workspace, path: str, fmt: str = "parquet") -> DataFrame:
    """The host dimension with column types inferred from the values."""
    return register_raw(ws, "host_games", path, fmt, infer_types=True).select(*raw.HOST_COLUMNS)


def conform_to_fact(df: DataFrame) -> DataFrame:
    """Select the 16 fact columns in order with the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def store_fact(ws: Workspace, events: DataFrame, noc_regions: DataFrame,
               overrides: Mapping[str, str] = DEFAULT_OVERRIDES, name: str = "fact") -> DataFrame:
    """Build the fact with its declared schema and store it as table ``name``."""
    return ws.save(conform_to_fact(build_fact(events, noc_regions, overrides)), name)


def override_stored_region(ws: Workspace, overrides: Mapping[str, str] = DEFAULT_OVERRIDES,
                           name: str = "fact") -> DataFrame:
    """Rewrite the stored fact with the region override applied.

    Parquet tables have no row-level update, so the update is a staged
    rewrite: the corrected rows go to new files and the table is re-pointed.
    """
    return ws.save(override_region(ws.table(name), overrides), name)


def export_fact_by_edition(fact: DataFrame, path: str) -> None:
    """Write the fact as Parquet partitioned by season and edition.

    Rows are range-partitioned on (season, games, id) first: each task then
    holds a contiguous slice of one or two editions, so it writes few files,
    and a large edition is split over several tasks instead of one. The
    folder ``path`` must not exist yet; an export never replaces files.
    """
    (fact.repartitionByRange("season", "games", "id")
     .write.mode("errorifexists")
     .partitionBy("season", "games").parquet(path))


def read_fact_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the fact's columns and types."""
    return conform_to_fact(spark.read.schema(FACT_SCHEMA).parquet(path))


def rows_per_folder(exported: DataFrame) -> DataFrame:
    return exported.groupBy("season", "games").agg(F.count(F.lit(1)).alias("rows"))


def latest_editions(events: DataFrame, n: int = 2) -> list[str]:
    """Labels of the ``n`` latest editions by year (ties by label)."""
    rows = (events.where(F.col("games").isNotNull()).select("games", lenient_int("year").alias("y")).distinct()
            .orderBy(F.desc_nulls_last("y"), F.desc("games")).limit(n).collect())
    return [r.games for r in rows]


def append_edition_results(ws: Workspace, events: DataFrame, noc_regions: DataFrame,
                           editions: Sequence[str], overrides: Mapping[str, str] = DEFAULT_OVERRIDES,
                           name: str = "fact") -> DataFrame:
    """Store the fact without ``editions``, then append their converted rows.

    ``editions`` are a few labels, so that both filters reach the scan. Rows
    without a label count as earlier. The append matches columns by position
    in the 16-column order and never replaces the table.
    """
    chosen = F.col("games").isin(list(editions))
    earlier = events.where(F.col("games").isNull() | ~chosen)
    later = events.where(chosen)
    store_fact(ws, earlier, noc_regions, overrides, name)
    return ws.append(conform_to_fact(build_fact(later, noc_regions, overrides)), name)


# Reference SQL (DuckDB): the loads keep every raw row unchanged, and the
# export holds every fact row under its season and edition.
LOAD_ATHLETE_EVENTS_SQL = ("SELECT id, name, sex, age, height, weight, team, noc, games, year, season, city, "
                           "sport, event, medal FROM athlete_events")
LOAD_NOC_REGIONS_SQL = "SELECT noc, region, notes FROM noc_regions"
LOAD_HOST_GAMES_SQL = "SELECT game, host_city, host_country FROM host_games"
FACT_BY_EDITION_EXPORT_SQL = with_fact("SELECT season, games, count(*) AS rows FROM fact GROUP BY season, games")
