"""Declared schemas of the input tables and readers that apply them.

Every reader declares its schema instead of inferring it: inference costs an extra pass over
the data and can change types between deliveries. Raw extracts keep their text columns as
strings so that cleaning decides, row by row, what parses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DRIVER_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("is_test_account", T.BooleanType()),
])

CITY_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

TRIPS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("driver_uuid", T.StringType()),
    T.StructField("city_uuid", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("request_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
])

# The accident extract as delivered: text columns stay text, cleaning types them.
ACCIDENTS_RAW_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("Month_Ending", T.StringType()),
    T.StructField("Segment", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Miles", T.StringType()),
    T.StructField("Reported_Accidents", T.DoubleType()),
])

POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("widgets", T.DoubleType()),
])

# Region boundaries: parts -> rings -> vertices -> [lng, lat]. The first ring of a part is
# its outer ring, further rings are holes.
GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

REGIONS_SCHEMA = T.StructType([
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("geometry", GEOMETRY_TYPE),
])

STATE_CODES_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
])

GEOCODES_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

FEATURE_COLLECTION_SCHEMA = ("features array<struct<id:string,properties:struct<name:string>,"
                             "geometry:struct<type:string,coordinates:string>>>")

SCHEMAS = {
    "driver": DRIVER_SCHEMA,
    "city": CITY_SCHEMA,
    "trips": TRIPS_SCHEMA,
    "accidents_raw": ACCIDENTS_RAW_SCHEMA,
    "points": POINTS_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "state_codes": STATE_CODES_SCHEMA,
    "geocodes": GEOCODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a named parquet table with its declared schema.

    Filters and projections applied later reach the parquet scan (pushdown and pruning).
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Region boundaries with the declared nested geometry schema: GeoJSON, JSON lines or parquet,
    by the path's ending."""
    if path.endswith(".geojson"):
        return read_geojson(spark, path)
    if path.endswith(".json") or path.endswith(".jsonl"):
        return spark.read.schema(REGIONS_SCHEMA).json(path)
    return spark.read.schema(REGIONS_SCHEMA).parquet(path)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Regions from one GeoJSON FeatureCollection; a feature's position is its ordinal.

    A Polygon is a region of one part. A feature whose geometry is missing or of another type has
    none here. A file that is not JSON raises an error.
    """
    found = spark.read.schema(FEATURE_COLLECTION_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)
    shape, coordinates = F.col("f.geometry.type"), F.col("f.geometry.coordinates")
    geometry = (F.when(shape == "Polygon", F.array(F.from_json(coordinates, GEOMETRY_TYPE.elementType)))
                .when(shape == "MultiPolygon", F.from_json(coordinates, GEOMETRY_TYPE)))
    return found.select(F.posexplode("features").alias("ordinal", "f")).select(
        "ordinal", F.col("f.properties.name").alias("name"), F.col("f.id").alias("id"), geometry.alias("geometry"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV with a header. Pass a schema for production reads; inference costs a pass.

    A header that names other columns than the schema, or in another order, raises an error.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header, all columns as text and found by name; quoted fields may hold line breaks.

    Because of those, a file is read by one task: deliver large extracts as many files.
    """
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
