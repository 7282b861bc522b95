"""The city list and its time zones.

The city file arrives as CSV with a header and four text columns ``id, city, lat, lng``;
coordinates usually use a decimal comma (``-33,865``), so they are quoted in the file. The
same four columns may also be stored as a Parquet table. Both readers return the raw text
columns; :func:`parse_cities` turns them into the valid city points every query matches
against, and :func:`validate_cities` lists the rows it cannot use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from geomarts.functions.parse import parse_decimal_comma

log = logging.getLogger(__name__)

CITY_FILE_SCHEMA = "id STRING, city STRING, lat STRING, lng STRING"

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_lat", T.DoubleType()),
        T.StructField("city_lng", T.DoubleType()),
        T.StructField("city_timezone", T.StringType()),
    ]
)


def read_city_file(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read the city CSV: a header line, then four string columns taken by position.

    The header's names are not trusted (``enforceSchema``); a decimal comma survives only in a
    quoted field, and ``sep`` allows files that use another separator. A file that cannot be
    read is logged and the error re-raised.
    """
    try:
        df = (
            spark.read.option("header", True)
            .option("enforceSchema", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("mode", "PERMISSIVE")
            .schema(CITY_FILE_SCHEMA)
            .csv(path)
        )
        # The path is resolved when the DataFrame is created, so a missing file fails here.
        return df
    except Exception:
        log.exception("cannot read the city file %s", path)
        raise


def read_city_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list stored as Parquet with the four text columns of the CSV file."""
    try:
        df = spark.read.parquet(path)
        return df.select(*[F.col(c).cast("string").alias(c) for c in ("id", "city", "lat", "lng")])
    except Exception:
        log.exception("cannot read the city table %s", path)
        raise


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """City-to-IANA-zone table ``(city, timezone)``, one row per city name."""
    return spark.read.parquet(path).select(F.col("city").cast("string"), F.col("timezone").cast("string"))


def _parsed(raw: DataFrame) -> DataFrame:
    lat = parse_decimal_comma("lat")
    lng = parse_decimal_comma("lng")
    return raw.select(
        F.col("id").alias("city_id"),
        "city",
        F.col("lat").alias("raw_lat"),
        F.col("lng").alias("raw_lng"),
        F.when(lat.between(-90.0, 90.0), lat).alias("city_lat"),
        F.when(lng.between(-180.0, 180.0), lng).alias("city_lng"),
    )


def parse_cities(raw: DataFrame, zones: DataFrame | None = None, allow: list[str] | None = None) -> DataFrame:
    """Valid city points with their time zone.

    A row is valid when both coordinates are plain decimal numbers (after ',' -> '.') within
    [-90, 90] and [-180, 180]. The zone is the ``timezone`` of the zone row whose city equals
    the name exactly, else null. Rows sharing a name stay separate rows. ``allow`` restricts
    the candidates to the listed names, matched exactly.
    """
    cities = _parsed(raw).where(F.col("city_lat").isNotNull() & F.col("city_lng").isNotNull())
    if allow is not None:
        cities = cities.where(F.col("city").isin(list(allow))) if allow else cities.limit(0)
    if zones is None:
        tz = cities.withColumn("city_timezone", F.lit(None).cast("string"))
    else:
        z = zones.select(F.col("city").alias("_zc"), F.col("timezone").alias("city_timezone"))
        tz = cities.join(z, cities["city"] == z["_zc"], "left")
    return tz.select("city_id", "city", "city_lat", "city_lng", "city_timezone")


def validate_cities(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """City rows that cannot be used, with the first reason that applies.

    ``bad_lat``, then ``bad_lng``, then ``no_timezone`` (coordinates fine, no zone row of the
    exact name), then ``duplicate_name`` (coordinates and zone fine, but another row with valid
    coordinates has the same name).
    """
    p = _parsed(raw)
    z = zones.select(F.col("city").alias("_zc"), F.lit(True).alias("_has_zone"))
    p = p.join(z, p["city"] == z["_zc"], "left")
    coords_ok = F.col("city_lat").isNotNull() & F.col("city_lng").isNotNull()
    same_name_valid = F.sum(F.when(coords_ok, 1).otherwise(0)).over(Window.partitionBy("city"))
    p = p.withColumn("_valid_same_name", same_name_valid)
    reason = (
        F.when(F.col("city_lat").isNull(), "bad_lat")
        .when(F.col("city_lng").isNull(), "bad_lng")
        .when(F.col("_has_zone").isNull(), "no_timezone")
        .when(F.col("_valid_same_name") > 1, "duplicate_name")
    )
    return (
        p.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("city_id", "city", "raw_lat", "raw_lng", "reason")
    )
