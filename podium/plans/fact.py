"""The typed fact table and the checks run on it.

The fact is one row per raw result row whose committee code is known:
five numeric text columns become integers, the country (``region``) is
attached from the committee-code dimension, and a map of committee codes can
override the country (historic codes that should report under one name).
Building it is a scan, a broadcast lookup and one projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from podium.functions.columns import is_convertible_int, lenient_int
from podium.sources.raw import EVENT_COLUMNS

# Countries forced for given committee codes: code YUG reports as Yugoslavia.
DEFAULT_OVERRIDES = {"YUG": "Yugoslavia"}

# Raw columns converted to integers.
INT_COLUMNS = ("id", "age", "height", "weight", "year")

FACT_SCHEMA = StructType([
    StructField("id", IntegerType()), StructField("name", StringType()),
    StructField("sex", StringType()), StructField("age", IntegerType()),
    StructField("height", IntegerType()), StructField("weight", IntegerType()),
    StructField("team", StringType()), StructField("noc", StringType()),
    StructField("region", StringType()), StructField("games", StringType()),
    StructField("year", IntegerType()), StructField("season", StringType()),
    StructField("city", StringType()), StructField("sport", StringType()),
    StructField("event", StringType()), StructField("medal", StringType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)


def region_with_overrides(noc: Column, region: Column, overrides: Mapping[str, str]) -> Column:
    """``region``, except that codes in ``overrides`` take the mapped name."""
    expr = None
    for code, name in overrides.items():
        expr = (F.when(noc == code, F.lit(name)) if expr is None
                else expr.when(noc == code, F.lit(name)))
    return expr.otherwise(region) if expr is not None else region


def code_lookup(noc_regions: DataFrame) -> DataFrame:
    """The committee-code dimension as ``(code_noc, code_region)``, broadcast
    when its size allows."""
    return (noc_regions.select(F.col("noc").alias("code_noc"),
                                                F.col("region").alias("code_region")))


def typed_entries(events: DataFrame, codes: DataFrame,
                  overrides: Mapping[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """Fact rows from raw rows and a prepared code lookup (see :func:`code_lookup`)."""
    joined = events.join(codes, F.col("noc") == F.col("code_noc"), "inner")
    cols = []
    for name in FACT_COLUMNS:
        if name == "region":
            cols.append(region_with_overrides(F.col("noc"), F.col("code_region"), overrides).alias("region"))
        elif name in INT_COLUMNS:
            cols.append(lenient_int(name).alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return joined.select(*cols)


def build_fact(events: DataFrame, noc_regions: DataFrame,
               overrides: Mapping[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """The typed 16-column fact from the raw results and the code dimension.

    Rows with a NULL or unknown code are dropped; repeated rows stay. Integer
    columns follow :func:`podium.functions.lenient_int`; other columns are
    copied unchanged.
    """
    return typed_entries(events, code_lookup(noc_regions), overrides)


def override_region(fact: DataFrame, overrides: Mapping[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """Set the country of every row whose code is a key of ``overrides``.

    Other rows and columns are unchanged; applying it twice changes nothing more.
    """
    return fact.withColumn("region", region_with_overrides(F.col("noc"), F.col("region"), overrides))


def audit_id_name_gap(fact: DataFrame) -> DataFrame:
    """Rows with an id minus rows with a name (0 on an empty fact).

    This is a completeness check; names shared by several ids are found by
    :func:`audit_shared_names`.
    """
    return fact.agg((F.count("id") - F.count("name")).alias("id_name_gap"))


def audit_missing_values(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL committee code, sport, event or sex."""
    return fact.where(F.col("noc").isNull() | F.col("sport").isNull()
                      | F.col("event").isNull() | F.col("sex").isNull())


def audit_shared_names(fact: DataFrame) -> DataFrame:
    """Names held by two or more distinct ids, with their ids and entries."""
    return (fact.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("entries"))
            .where(F.col("ids") >= 2))


def fact_preview(fact: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the fact, for inspection."""
    return fact.limit(n)


def audit_dimension_keys(events: DataFrame, noc_regions: DataFrame, host_games: DataFrame) -> DataFrame:
    """Keys that the dimension joins lose or multiply, one row per problem key.

    kind is one of unmatched_code, null_region, unhosted_edition,
    repeated_host, unknown_host_country; rows counts the raw result rows (or,
    for the host kinds, the host rows) that carry the key.
    """
    codes = noc_regions.select("noc", "region")
    hosts = host_games.select("game", "host_country")
    code_rows = events.where(F.col("noc").isNotNull()).groupBy("noc").agg(F.count(F.lit(1)).alias("rows"))
    unmatched = (code_rows.join(codes.select("noc"), "noc", "left_anti")
                 .select(F.lit("unmatched_code").alias("kind"), F.col("noc").alias("key_value"), "rows"))
    null_region = (codes.where(F.col("region").isNull()).select("noc")
                   .join(code_rows, "noc", "left")
                   .select(F.lit("null_region").alias("kind"), F.col("noc").alias("key_value"),
                           F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    edition_rows = events.groupBy("games").agg(F.count(F.lit(1)).alias("rows"))
    unhosted = (edition_rows.join(hosts.select(F.col("game").alias("games")), "games", "left_anti")
                .select(F.lit("unhosted_edition").alias("kind"), F.col("games").alias("key_value"), "rows"))
    repeated = (hosts.groupBy("game").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
                .select(F.lit("repeated_host").alias("kind"), F.col("game").alias("key_value"), "rows"))
    unknown = (hosts.groupBy("host_country").agg(F.count(F.lit(1)).alias("rows"))
               .join(codes.where(F.col("region").isNotNull()).select(F.col("region").alias("host_country")),
                     "host_country", "left_anti")
               .select(F.lit("unknown_host_country").alias("kind"), F.col("host_country").alias("key_value"), "rows"))
    return unmatched.unionByName(null_region).unionByName(unhosted).unionByName(repeated).unionByName(unknown)


# Order of the load rules checked by validate_raw_entries; the first failure is the reason.
VALIDATION_REASONS = ("bad_id", "unknown_noc", "bad_number", "bad_medal", "bad_sex")


def validate_raw_entries(events: DataFrame, noc_regions: DataFrame) -> DataFrame:
    """Raw rows that break a load rule, with the first broken rule as ``reason``.

    Rules in order: the id converts to an integer; the code is known; age,
    height, weight and year are NULL, ``NA`` or convertible; the medal is
    Gold, Silver, Bronze or NA; the sex is M or F. All text compares exactly.
    """
    known = (noc_regions.where(F.col("noc").isNotNull())
                              .select(F.col("noc").alias("known_noc")).distinct())
    flagged = events.join(known, F.col("noc") == F.col("known_noc"), "left")

    def number_ok(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "NA") | is_convertible_int(c)

    numbers_ok = number_ok("age") & number_ok("height") & number_ok("weight") & number_ok("year")
    medal_ok = F.coalesce(F.col("medal").isin("Gold", "Silver", "Bronze", "NA"), F.lit(False))
    sex_ok = F.coalesce(F.col("sex").isin("M", "F"), F.lit(False))
    reason = (F.when(~is_convertible_int("id"), F.lit("bad_id"))
              .when(F.col("known_noc").isNull(), F.lit("unknown_noc"))
              .when(~numbers_ok, F.lit("bad_number"))
              .when(~medal_ok, F.lit("bad_medal"))
              .when(~sex_ok, F.lit("bad_sex")))
    return (flagged.select(*EVENT_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Failing rows per reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def _lenient_int_sql(c: str) -> str:
    t = f"trim(a.{c})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(concat(regexp_extract({t}, '^([+-]?)', 1), "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')) AS INTEGER) END")


# Reference SQL (DuckDB) for the fact: the plain join and casts, default override.
FACT_SQL = f"""
SELECT {_lenient_int_sql('id')} AS id, a.name, a.sex,
       {_lenient_int_sql('age')} AS age, {_lenient_int_sql('height')} AS height,
       {_lenient_int_sql('weight')} AS weight, a.team, a.noc,
       CASE WHEN a.noc = 'YUG' THEN 'Yugoslavia' ELSE n.region END AS region,
       a.games, {_lenient_int_sql('year')} AS year, a.season, a.city, a.sport, a.event, a.medal
FROM athlete_events a JOIN noc_regions n ON a.noc = n.noc
"""


def with_fact(body: str) -> str:
    """Prefix reference SQL that reads ``fact`` with the fact's definition."""
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH fact AS ({FACT_SQL}), {body[5:]}"
    return f"WITH fact AS ({FACT_SQL}) {body}"


# Reference SQL (DuckDB) of each fact-level query.
BUILD_FACT_SQL = with_fact("SELECT * FROM fact")
AUDIT_ID_NAME_GAP_SQL = with_fact("SELECT count(id) - count(name) AS id_name_gap FROM fact")
AUDIT_MISSING_VALUES_SQL = with_fact(
    "SELECT * FROM fact WHERE noc IS NULL OR sport IS NULL OR event IS NULL OR sex IS NULL")
AUDIT_SHARED_NAMES_SQL = with_fact("""
SELECT name, count(DISTINCT id) AS ids, count(*) AS entries
FROM fact WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
""")
AUDIT_DIMENSION_KEYS_SQL = """
SELECT 'unmatched_code' AS kind, a.noc AS key_value, count(*) AS rows
FROM athlete_events a WHERE a.noc IS NOT NULL AND a.noc NOT IN (SELECT noc FROM noc_regions WHERE noc IS NOT NULL)
GROUP BY a.noc
UNION ALL
SELECT 'null_region', n.noc, (SELECT count(*) FROM athlete_events a WHERE a.noc = n.noc)
FROM noc_regions n WHERE n.region IS NULL
UNION ALL
SELECT 'unhosted_edition', a.games, count(*)
FROM athlete_events a WHERE NOT EXISTS (SELECT 1 FROM host_games h WHERE h.game = a.games)
GROUP BY a.games
UNION ALL
SELECT 'repeated_host', game, count(*) FROM host_games GROUP BY game HAVING count(*) >= 2
UNION ALL
SELECT 'unknown_host_country', h.host_country, count(*)
FROM host_games h WHERE NOT EXISTS (SELECT 1 FROM noc_regions n WHERE n.region = h.host_country)
GROUP BY h.host_country
"""


def _converts_sql(c: str) -> str:
    return f"coalesce({_lenient_int_sql(c).replace('a.', '')} IS NOT NULL, false)"


VALIDATE_RAW_ENTRIES_SQL = f"""
SELECT a.*, CASE
  WHEN NOT {_converts_sql('id')} THEN 'bad_id'
  WHEN a.noc IS NULL OR NOT EXISTS (SELECT 1 FROM noc_regions n WHERE n.noc = a.noc) THEN 'unknown_noc'
  WHEN NOT ((a.age IS NULL OR a.age = 'NA' OR {_converts_sql('age')})
        AND (a.height IS NULL OR a.height = 'NA' OR {_converts_sql('height')})
        AND (a.weight IS NULL OR a.weight = 'NA' OR {_converts_sql('weight')})
        AND (a.year IS NULL OR a.year = 'NA' OR {_converts_sql('year')})) THEN 'bad_number'
  WHEN a.medal IS NULL OR a.medal NOT IN ('Gold', 'Silver', 'Bronze', 'NA') THEN 'bad_medal'
  WHEN a.sex IS NULL OR a.sex NOT IN ('M', 'F') THEN 'bad_sex'
END AS reason
FROM athlete_events a
WHERE reason IS NOT NULL
"""
