"""Writers: catalog tables, parquet tables, sorted CSV reports and GeoJSON maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import fresh_work_dir

#: For CSV files that hold texts unchanged: by default Spark cuts off spaces around them.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Create catalog table ``name`` from ``df``; fails if the table already exists."""
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return a reader of what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a new parquet table in the shared work folder.

    It is computed once however often it is read, and Spark knows its size in bytes when it
    chooses how to join it.
    """
    return write_table(df, fresh_work_dir(df.sparkSession, purpose))


def write_csv(df: DataFrame, path: str, order_by: list[str | Column], mode: str = "errorifexists") -> None:
    """Write a report as CSV with a header, rows sorted by ``order_by``.

    The sort is a range-partitioned global sort, so each output part holds a contiguous key
    range and the parts, read in name order, are in order. Reports are small (one row per
    group); ``coalesce(1)`` after the sort keeps the order and yields one file. Texts are written as
    they are, with the spaces around them.
    """
    df.orderBy(*order_by).coalesce(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_geojson(regions: DataFrame, path: str, properties: list[str], mode: str = "errorifexists") -> None:
    """Write regions as one GeoJSON FeatureCollection, in order of ``ordinal``.

    A region of one part becomes a Polygon, any other a MultiPolygon; one without geometry has
    null. ``properties`` names the columns that each feature carries. The file has a line for each
    region and is written by one task, line by line.
    """
    def shape(kind: str, coordinates: Column) -> Column:
        return F.to_json(F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates")))

    parts = F.col("geometry")
    geometry = F.when(F.size(parts) == 1, shape("Polygon", F.get(parts, 0))).when(parts.isNotNull(), shape("MultiPolygon", parts))
    attributes = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    name = F.get(F.split(F.to_json(F.array("id")), r"^\[|\]$"), 1)
    comma = F.when(F.row_number().over(Window.orderBy("ordinal")) > 1, ",").otherwise("")
    feature = F.concat(comma, F.lit('{"type":"Feature","id":'), name, F.lit(',"properties":'), attributes,
                       F.lit(',"geometry":'), F.coalesce(geometry, F.lit("null")), F.lit("}"))
    one = regions.sparkSession.range(1)
    lines = (one.select(F.lit(0).alias("place"), F.lit(0).alias("ordinal"), F.lit('{"type":"FeatureCollection","features":[').alias("line"))
             .unionAll(regions.select(F.lit(1), "ordinal", feature)).unionAll(one.select(F.lit(2), F.lit(0), F.lit("]}"))))
    lines.repartition(1).sortWithinPartitions("place", "ordinal").select("line").write.mode(mode).text(path)
