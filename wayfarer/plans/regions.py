"""Regional totals: robust widget statistics, quantile trimming, point-in-region totals,
geocoder-based totals and the map table with quantile colour classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import nan_to_null, scale, ts_literal
from wayfarer.functions.geocode import composed, is_region_result, parse_response, response_problem, result_region
from wayfarer.operators.components import connected_components
from wayfarer.operators.nearest import nearest_region
from wayfarer.operators.quantiles import approx_quantile_row, quantile_row
from wayfarer.operators.simplify import simplify_boundaries
from wayfarer.operators.spatial import assign_region, region_edges, stored_region_index
from wayfarer.session import fresh_work_dir
from wayfarer.sources import POINTS_SCHEMA, load_table, read_csv, read_regions, store, write_csv, write_geojson, write_table

TRIM_LOW, TRIM_HIGH = 0.005, 0.995
CLASS_BREAKS = (0.0, 0.3, 0.6, 0.75, 0.9, 0.95, 0.99, 1.0)


# -- points -----------------------------------------------------------------------------------

def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points once per point id (repeats are identical rows); NaN widgets read as NULL."""
    return once_per_id(load_table(spark, data_dir, "points"))


def once_per_id(points: DataFrame) -> DataFrame:
    """Points once per point id; NaN widgets read as NULL."""
    return points.dropDuplicates(["point_id"]).withColumn("widgets", nan_to_null("widgets"))


def valid_coordinates() -> Column:
    return (F.col("lng").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lng") & ~F.isnan("lat"))


def _cuts(points: DataFrame) -> DataFrame:
    return quantile_row(points, "widgets", [TRIM_LOW, TRIM_HIGH], ["cut_low", "cut_high"])


def trim_widgets(points: DataFrame, sides: str = "upper") -> DataFrame:
    """Points whose widgets lie within the quantile cuts of all non-NULL widgets: ``<= q(0.995)``,
    and with ``sides="both"`` also ``>= q(0.005)``. The cuts are one-row scalar subqueries."""
    points = store(points, "points")
    cuts = _cuts(points)
    keep = F.col("widgets") <= cuts.select("cut_high").scalar()
    if sides == "both":
        keep = keep & (F.col("widgets") >= cuts.select("cut_low").scalar())
    elif sides != "upper":
        raise ValueError("sides must be 'upper' or 'both'")
    return points.where(keep)


def widget_profile(spark: SparkSession, data_dir: str, sides: str = "upper", approx: bool = False) -> DataFrame:
    """Mean, median and IQR of widgets before and after trimming, raw extremes and the cuts."""
    pts = store(distinct_points(spark, data_dir).select("widgets").where(F.col("widgets").isNotNull()), "widgets")
    quantiles = approx_quantile_row if approx else quantile_row
    names = ["q1", "median", "q3"]
    raw = store(quantiles(pts, "widgets", [0.25, 0.5, 0.75, TRIM_LOW, TRIM_HIGH], [*names, "cut_low", "cut_high"]), "widget-quantiles")
    keep = F.col("widgets") <= raw.select("cut_high").scalar()
    if sides == "both":
        keep = keep & (F.col("widgets") >= raw.select("cut_low").scalar())
    trimmed = store(quantiles(pts.where(keep), "widgets", [0.25, 0.5, 0.75], names), "widget-quantiles")
    r, t = (q.select(F.struct("*")).scalar() for q in (raw, trimmed))
    kept = F.when(keep, F.col("widgets"))
    sums = pts.agg(F.avg("widgets").alias("raw_mean"), F.min("widgets").alias("raw_min"), F.max("widgets").alias("raw_max"),
                   F.avg(kept).alias("trimmed_mean"), F.count(kept).alias("trimmed_rows"))
    return sums.select(
        "raw_mean", r["median"].alias("raw_median"), (r["q3"] - r["q1"]).alias("raw_iqr"), "raw_min", "raw_max",
        r["cut_low"].alias("cut_low"), r["cut_high"].alias("cut_high"),
        "trimmed_mean", t["median"].alias("trimmed_median"), (t["q3"] - t["q1"]).alias("trimmed_iqr"), "trimmed_rows")


def widget_profile_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widget profile with both tails cut at the 0.5% and 99.5% quantiles."""
    return widget_profile(spark, data_dir, sides="both")


def widget_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widget profile with sketched quantiles (rank error within 0.001 n), for huge inputs."""
    return widget_profile(spark, data_dir, approx=True).drop("cut_low")


def widget_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows whose widgets are at most the 99.5% quantile."""
    pts = distinct_points(spark, data_dir).where(F.col("widgets").isNotNull())
    return trim_widgets(pts).select("point_id", "lng", "lat", "widgets")


def invalid_points(points: DataFrame) -> DataFrame:
    """Points that cannot be placed or summed, with the first failing check."""
    lng, lat = F.col("lng"), F.col("lat")
    reason = (F.when(~valid_coordinates(), F.lit("coordinates"))
              .when((lng < -180) | (lng > 180) | (lat < -90) | (lat > 90), F.lit("range"))
              .when(F.col("widgets").isNull(), F.lit("widgets")))
    return points.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("point_id", "reason")


def invalid_points_quarantine(spark: SparkSession, data_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Point rows set aside with a reason; optionally written to their own table."""
    df = invalid_points(distinct_points(spark, data_dir))
    return write_table(df, quarantine_to or fresh_work_dir(spark, "invalid-points"))


# -- regions ----------------------------------------------------------------------------------

def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "regions")


def _names(regions: DataFrame) -> DataFrame:
    return regions.select(F.col("ordinal").alias("_o"), F.col("name"))


def kept_points(spark: SparkSession, data_dir: str, sides: str = "upper") -> DataFrame:
    """Distinct points with widgets inside the cuts and valid coordinates."""
    return usable_points(distinct_points(spark, data_dir), sides)


def usable_points(points: DataFrame, sides: str = "upper") -> DataFrame:
    """Those of distinct points with widgets inside the cuts and valid coordinates."""
    return trim_widgets(points.where(F.col("widgets").isNotNull()), sides).where(valid_coordinates())


def region_totals(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum of widgets per containing region (lowest ordinal wins): ``state, total_widgets``."""
    a = assign_region(points.select("point_id", "lng", "lat", "widgets"), regions, how="inner")
    g = a.groupBy("ordinal").agg(F.sum("widgets").alias("total_widgets"))
    return g.join(_names(regions), F.col("ordinal") == F.col("_o")).select(F.col("name").alias("state"), "total_widgets")


def state_totals(spark: SparkSession, data_dir: str, sides: str = "upper", csv_path: str | None = None,
                 rejects_to: str | None = None) -> DataFrame:
    """Total widgets per region after the quantile cut, each point in the first region containing it.

    The table is written as CSV to the folder ``csv_path`` (header ``state,total_widgets``, sorted
    by state) and points with unusable coordinates, with reasons, to the parquet table
    ``rejects_to``; both are new folders by default. Returns what the CSV holds.
    """
    totals = region_totals(kept_points(spark, data_dir, sides), _regions(spark, data_dir))
    write_table(invalid_points(distinct_points(spark, data_dir)), rejects_to or fresh_work_dir(spark, "invalid-points"))
    csv_path = csv_path or fresh_work_dir(spark, "state-totals")
    write_csv(totals, csv_path, ["state"])
    return read_csv(spark, csv_path, totals.schema)


def state_totals_trim_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region totals with both widget tails cut."""
    return state_totals(spark, data_dir, sides="both")


def point_region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region (ordinal, name) each valid point falls in, or NULLs."""
    pts = distinct_points(spark, data_dir).where(valid_coordinates()).select("point_id", "lng", "lat")
    regions = _regions(spark, data_dir)
    a = assign_region(pts, regions, how="left")
    j = a.join(_names(regions), F.col("ordinal") == F.col("_o"), "left")
    return j.select("point_id", F.col("ordinal").cast("int").alias("ordinal"), "name")


def unassigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points inside no region, which region totals drop."""
    pts = distinct_points(spark, data_dir).where(valid_coordinates())
    a = assign_region(pts.select("point_id", "lng", "lat", "widgets"), _regions(spark, data_dir), how="left")
    return a.where(F.col("ordinal").isNull()).select("point_id", "lng", "lat", "widgets")


def nearest_region_for_unassigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region nearest to each point on the map that lies in none, and its distance in degrees."""
    on_map = "lng between -180 and 180 and lat between -90 and 90"
    regions = _regions(spark, data_dir)
    points = store(unassigned_points(spark, data_dir).where(on_map).select("point_id", "lng", "lat"), "unassigned-points")
    near = nearest_region(points, regions)
    return near.join(_names(regions), F.col("ordinal") == F.col("_o")).select("point_id", F.col("ordinal").cast("int").alias("ordinal"), "name", "distance")


def region_point_totals_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region totals after the cut plus one NULL-state row for kept points inside no region."""
    regions = _regions(spark, data_dir)
    a = assign_region(kept_points(spark, data_dir).select("point_id", "lng", "lat", "widgets"), regions, how="left")
    g = a.groupBy("ordinal").agg(F.count(F.lit(1)).alias("points"), F.sum("widgets").alias("total_widgets"))
    j = g.join(_names(regions), F.col("ordinal") == F.col("_o"), "left")
    return j.select(F.col("name").alias("state"), "points", "total_widgets")


def merge_partial_totals(partials: DataFrame, key: str = "state", value: str = "total") -> DataFrame:
    """Merge per-batch partial totals: one row per key with the sum of its partial values."""
    return partials.groupBy(key).agg(F.sum(value).alias("total_widgets")).withColumnRenamed(key, "state")


# -- neighbours and concentrations -------------------------------------------------------------

def neighbouring_regions(regions: DataFrame) -> DataFrame:
    """Pairs of regions that share a border, not only a corner: ``ordinal, neighbour``, in both directions."""
    one, other = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    edges = region_edges(regions).where(one != other).select("ordinal", F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    return edges.join(edges.withColumnRenamed("ordinal", "neighbour"), ["a", "b"]).where("ordinal != neighbour").select("ordinal", "neighbour").distinct()


def region_neighbour_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each region's widget total and those of its neighbours are; a last row without name has Moran's I of the map.

    The similarity is the product of both deviations from the mean total, over the totals' variance: above
    0 among neighbours on the same side of the mean. Regions without widgets have a total of 0.
    """
    regions = _regions(spark, data_dir)
    totals = region_totals(kept_points(spark, data_dir), regions)
    values = store(regions.select("ordinal", "name").join(totals, F.col("name") == F.col("state"), "left").select(
        "ordinal", "name", F.coalesce("total_widgets", F.lit(0.0)).alias("total_widgets")), "region-totals")
    near = neighbouring_regions(regions).join(values.select(F.col("ordinal").alias("neighbour"), "total_widgets"), "neighbour")
    near = near.groupBy("ordinal").agg(F.count("*").alias("neighbours"), F.avg("total_widgets").alias("neighbour_mean"))
    map_ = values.agg(F.struct(F.avg("total_widgets").alias("mean"), F.var_pop("total_widgets").alias("variance")).alias("m")).scalar()
    alike = F.try_divide((F.col("total_widgets") - map_["mean"]) * (F.col("neighbour_mean") - map_["mean"]), map_["variance"])
    each = store(values.join(near, "ordinal", "left").select(
        "name", "total_widgets", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_mean", alike.alias("similarity")), "similarity")
    whole = each.agg(F.sum("total_widgets").alias("total_widgets"), (F.sum("neighbours") / 2).cast("long").alias("neighbours"), F.avg("similarity").alias("similarity"))
    return each.unionByName(whole.withColumns({"name": F.lit(None).cast("string"), "neighbour_mean": F.lit(None).cast("double")}))


def widget_hotspots(spark: SparkSession, data_dir: str, cell: float = 0.25, dense_from: float = 0.9) -> DataFrame:
    """Connected areas of the map with the highest widget totals, each named by its westernmost cell.

    The map is cut into square cells; those with a total of at least the ``dense_from`` quantile of all
    are dense, and dense cells that touch, also at a corner, are one area. Widgets above the upper
    cut do not count.
    """
    points = trim_widgets(distinct_points(spark, data_dir).where("widgets is not null")).where("lng between -180 and 180 and lat between -90 and 90")
    cells = store(points.groupBy(F.floor(F.col("lng") / cell).alias("cx"), F.floor(F.col("lat") / cell).alias("cy")).agg(
        F.count("*").alias("points"), F.sum("widgets").alias("widgets")), "map-cells")
    bound = quantile_row(cells, "widgets", [dense_from], ["bound"]).scalar()
    node = F.shiftleft("cx", 32) + F.col("cy")
    dense = store(cells.where(F.col("widgets") >= bound).withColumn("node", node), "dense-cells")
    # Of the eight cells around, four are enough: the others see this one.
    around = F.array(*(F.col("node") + ((dx << 32) + dy) for dx, dy in ((1, -1), (1, 0), (1, 1), (0, 1))))
    touching = dense.select(F.col("node").alias("a"), F.explode(around).alias("b")).join(dense.select(F.col("node").alias("b")), "b")
    areas = dense.join(connected_components(touching), "node", "left").withColumn("area", F.coalesce("root", "node"))
    found = areas.groupBy("area").agg(F.min(F.struct("cx", "cy")).alias("corner"), F.count("*").alias("cells"), F.sum("points").alias("points"), F.sum("widgets").alias("total_widgets"))
    return found.select((F.col("corner.cx") * cell).alias("west"), (F.col("corner.cy") * cell).alias("south"), "cells", "points", "total_widgets")


def simplified_map_boundaries(spark: SparkSession, data_dir: str, tolerance: float = 0.1, geojson: str | None = None) -> DataFrame:
    """Region boundaries with fewer vertices, neighbours still sharing theirs; also written as GeoJSON to a new folder ``geojson``."""
    simple = store(simplify_boundaries(_regions(spark, data_dir), tolerance).select("ordinal", "id", "name", "geometry"), "simple-regions")
    write_geojson(simple, geojson or fresh_work_dir(spark, "simple-map"), ["name"])
    return simple


# -- geocoder responses -----------------------------------------------------------------------

def _geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "geocodes")


def region_matches(geocodes: DataFrame) -> DataFrame:
    """One row per result naming a region: ``point_id, fetched_at, result_index, state``."""
    g = geocodes.select("point_id", "fetched_at", parse_response("response").alias("_r"))
    x = g.select("point_id", "fetched_at", F.posexplode("_r").alias("result_index", "_res"))
    return x.where(is_region_result(F.col("_res"))).select(
        "point_id", "fetched_at", F.col("result_index").cast("int").alias("result_index"),
        result_region(F.col("_res")).alias("state"))


def geocode_state_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region names found in the stored responses, one row per matching result."""
    return region_matches(_geocodes(spark, data_dir))


def latest_responses(geocodes: DataFrame) -> DataFrame:
    """Each point's latest response (greatest ``fetched_at``; ties: smallest text, NULL last).

    One aggregate with a struct minimum, partially aggregated before the shuffle, so a point with
    many responses does not gather them in one place.
    """
    # time left until a far date: smallest for the latest response, free of any session time zone
    until = ts_literal("9999-12-31 00:00:00") - F.col("fetched_at")
    order = F.struct(until.alias("t"),
                     F.col("response").isNull().alias("nul"), F.col("response").alias("response"))
    return geocodes.groupBy("point_id").agg(F.min(order).alias("_m")).select("point_id", F.col("_m.response").alias("response"))


def geocode_totals(spark: SparkSession, data_dir: str, first_only: bool = False) -> DataFrame:
    """Widgets per region name from each kept point's latest response; every matching result
    counts, or only the first with ``first_only``."""
    pts = distinct_points(spark, data_dir).where(F.col("widgets").isNotNull())
    pts = trim_widgets(pts).select("point_id", "widgets")
    resp = latest_responses(_geocodes(spark, data_dir)).select("point_id", parse_response("response").alias("_r"))
    hits = F.filter(F.col("_r"), is_region_result)
    if first_only:
        names = resp.select("point_id", result_region(F.get(hits, 0)).alias("state"),
                            (F.size(hits) > 0).alias("_any")).where("_any")
    else:
        names = resp.select("point_id", F.explode(hits).alias("_res")).select("point_id", result_region(F.col("_res")).alias("state"))
    j = pts.join(names, "point_id")
    return j.groupBy("state").agg(F.sum("widgets").alias("total_widgets"))


def geocode_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget totals per region name from stored responses, counting every matching result."""
    return geocode_totals(spark, data_dir)


def geocode_first_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder totals where each point counts at most once, for its first matching result."""
    return geocode_totals(spark, data_dir, first_only=True)


def geocoded_states(geocodes: DataFrame) -> DataFrame:
    """The region that each point's latest response names first: ``point_id, geocoded_state``; NULL if none."""
    first = F.get(F.filter(parse_response("response"), is_region_result), 0)
    return latest_responses(geocodes).select("point_id", result_region(first).alias("geocoded_state"))


def region_assignment_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and widgets by the region that boundaries give and the one the geocoder's latest response names.

    Covers all points with a response. NULL stands for no region; names are compared in composed form.
    """
    pts = distinct_points(spark, data_dir).join(geocoded_states(_geocodes(spark, data_dir)), "point_id")
    regions = _regions(spark, data_dir)
    placed = assign_region(pts.withColumns({c: nan_to_null(c) for c in ("lng", "lat")}), regions, how="left")
    pairs = placed.groupBy("ordinal", "geocoded_state").agg(F.count("*").alias("points"), F.sum(F.coalesce("widgets", F.lit(0.0))).alias("widgets"))
    pairs = pairs.join(_names(regions), F.col("ordinal") == F.col("_o"), "left")
    return pairs.groupBy(composed("name").alias("boundary_state"), composed("geocoded_state").alias("geocoded_state")).agg(
        F.sum("points").alias("points"), F.sum("widgets").alias("widgets"))


def recovered_totals(points: DataFrame, regions: DataFrame, geocodes: DataFrame, within: float = 0.1) -> DataFrame:
    """Points and widgets by region and by the way in which the region was found: ``state, way, points, total_widgets``.

    The first way that gives a region counts: ``boundary`` (the point lies in it), ``exchanged`` (it
    does with longitude and latitude exchanged), ``geocode`` (the latest response names it), ``nearest``
    (it is at most ``within`` degrees away). Other points have way ``none`` and no state, so the rows
    add up to all ``points``. Only points that one way leaves over are looked at by the next.
    """
    index = stored_region_index(regions)
    points = points.select("point_id", "widgets", *(nan_to_null(c).alias(c) for c in ("lng", "lat")))
    placed = store(assign_region(points, regions, how="left", index=index), "placed-points")
    rest = assign_region(placed.where("ordinal is null").drop("ordinal"), regions, lng="lat", lat="lng", how="left", out="exchanged", index=index)
    names = regions.groupBy(composed("name").alias("_name")).agg(F.min("ordinal").alias("geocode"))
    named = geocoded_states(geocodes).join(names, composed("geocoded_state") == F.col("_name")).select("point_id", "geocode")
    rest = store(rest.join(named, "point_id", "left"), "unplaced-points")
    lost = rest.where("exchanged is null and geocode is null and lng between -180 and 180 and lat between -90 and 90")
    near = nearest_region(store(lost.select("point_id", "lng", "lat"), "unplaced-points"), regions).where(F.col("distance") <= within)
    rest = rest.join(near.select("point_id", F.col("ordinal").alias("nearest")), "point_id", "left")
    ways = ("exchanged", "geocode", "nearest")
    way = F.coalesce(*(F.when(F.col(w).isNotNull(), F.lit(w)) for w in ways), F.lit("none"))
    every = placed.where("ordinal is not null").select("ordinal", F.lit("boundary").alias("way"), "widgets").unionByName(
        rest.select(F.coalesce(*ways).alias("ordinal"), way.alias("way"), "widgets"))
    totals = every.groupBy("ordinal", "way").agg(F.count("*").alias("points"), F.sum("widgets").alias("total_widgets"))
    return totals.join(_names(regions), F.col("ordinal") == F.col("_o"), "left").select(F.col("name").alias("state"), "way", "points", "total_widgets")


def widget_totals_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region totals after the quantile cut that lose no point silently; see :func:`recovered_totals`."""
    points = trim_widgets(distinct_points(spark, data_dir).where(F.col("widgets").isNotNull()))
    return recovered_totals(points, _regions(spark, data_dir), _geocodes(spark, data_dir))


def geocode_response_rejects(spark: SparkSession, data_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Stored responses that cannot be read: ``missing`` (NULL) or ``malformed``; optionally written."""
    g = _geocodes(spark, data_dir)
    df = g.select("point_id", "fetched_at", response_problem("response").alias("reason")).where(F.col("reason").isNotNull())
    return write_table(df, quarantine_to or fresh_work_dir(spark, "geocode-rejects"))


# -- map table --------------------------------------------------------------------------------

def state_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region name with its two-letter code; unknown names give NULL."""
    r = _regions(spark, data_dir).select("name")
    codes = load_table(spark, data_dir, "state_codes").select(F.col("name").alias("_n"), "code")
    return r.join(codes, F.col("name") == F.col("_n"), "left").select("name", "code")


def class_breaks(values: DataFrame, col: str, probs=CLASS_BREAKS) -> DataFrame:
    """Break values at ``probs`` (linear interpolation): ``p, break_value``.

    ``values`` has one row per region - bounded by the boundary table, not by the point data -
    so Spark's in-memory ``percentile`` is the right tool here.
    """
    q = values.agg(F.percentile(F.col(col), [float(p) for p in probs]).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "break_value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "break_value")


def _map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = region_totals(kept_points(spark, data_dir), _regions(spark, data_dir))
    return in_millions(totals, load_table(spark, data_dir, "state_codes"))


def in_millions(totals: DataFrame, codes: DataFrame) -> DataFrame:
    """Regional totals with the region's code, if it has one: ``state, code, total_millions``."""
    codes = codes.select(F.col("name").alias("_n"), "code")
    t = totals.join(codes, F.col("state") == F.col("_n"), "left")
    return t.select("state", "code", scale("total_widgets").alias("total_millions"))


def quantile_class_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight colour-class breaks: quantiles of regional totals in millions."""
    return class_breaks(_map_values(spark, data_dir), "total_millions")


def choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region with widgets: code, total in millions and colour class 0..6 (left-closed bins,
    the last including the maximum)."""
    return with_classes(_map_values(spark, data_dir))


def with_classes(values: DataFrame) -> DataFrame:
    """Colour class of each of the regional totals ``state, code, total_millions``."""
    vals = store(values, "map-values")  # rows and breaks from the same sums
    inner = [float(p) for p in CLASS_BREAKS[1:-1]]
    breaks = vals.agg(F.percentile(F.col("total_millions"), inner).alias("_b")).select("_b").scalar()
    j = vals.withColumn("_b", breaks)
    cls = F.size(F.filter(F.col("_b"), lambda v: v <= F.col("total_millions")))
    return j.select("state", "code", "total_millions", cls.cast("int").alias("class"))


def region_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region with the map value bound by code; regions without data remain, empty."""
    return bind_values(_regions(spark, data_dir), choropleth_table(spark, data_dir)).select(
        "id", "name", "total_millions", "class")


def bind_values(regions: DataFrame, classes: DataFrame) -> DataFrame:
    """All regions, with total and class where ``classes`` has the region's id as code."""
    values = classes.select(F.col("code").alias("_code"), "total_millions", "class")
    return regions.join(values, F.col("id") == F.col("_code"), "left").drop("_code")


def widget_map(spark: SparkSession, points_csv: str, boundaries: str, codes: DataFrame, folder: str | None = None) -> DataFrame:
    """The widget map from delivered files: a CSV of points and a GeoJSON file of boundaries.

    Writes to ``folder``, a new one by default: ``rejects`` (points with unusable coordinates or
    widgets, with reasons), ``totals`` (a CSV sorted by state) and ``map.geojson`` (every region
    with its total and class). Returns the map's regions with their numbers of parts and holes.
    """
    folder = folder or fresh_work_dir(spark, "widget-map")
    points = store(once_per_id(read_csv(spark, points_csv, POINTS_SCHEMA)), "points")
    regions = store(read_regions(spark, boundaries), "regions")
    write_table(invalid_points(points), f"{folder}/rejects")
    totals = store(region_totals(usable_points(points), regions), "region-totals")
    write_csv(totals, f"{folder}/totals", ["state"])
    features = store(bind_values(regions, with_classes(in_millions(totals, codes))), "map-regions")
    write_geojson(features, f"{folder}/map.geojson", ["name", "total_millions", "class"])
    rings = F.aggregate("geometry", F.lit(0), lambda n, part: n + F.size(part))
    parts = F.size("geometry")
    return features.select("id", "name", F.coalesce(parts, F.lit(0)).alias("parts"), F.coalesce(rings - parts, F.lit(0)).alias("holes"),
                           "total_millions", "class")


# -- reference SQL (DuckDB dialect) -----------------------------------------------------------
# NaN is also recognised through its text form: DuckDB's isnan misses some stored NaN values.
# Containment is stated without a grid: bounding-box candidates, then every edge of the part.

_POINTS = """
WITH pts AS (SELECT DISTINCT point_id, lng, lat, CASE WHEN (isnan(widgets) OR lower(CAST(widgets AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE widgets END AS widgets
             FROM points),
w AS (SELECT * FROM pts WHERE widgets IS NOT NULL),
cut AS (SELECT quantile_cont(widgets, 0.005) AS lo, quantile_cont(widgets, 0.995) AS hi FROM w),
valid AS (SELECT * FROM pts WHERE lng IS NOT NULL AND lat IS NOT NULL AND NOT (isnan(lng) OR lower(CAST(lng AS VARCHAR)) LIKE '%nan%') AND NOT (isnan(lat) OR lower(CAST(lat AS VARCHAR)) LIKE '%nan%')),
kept AS (SELECT valid.* FROM valid, cut WHERE widgets <= cut.hi),
kept_both AS (SELECT valid.* FROM valid, cut WHERE widgets <= cut.hi AND widgets >= cut.lo),
parts AS (SELECT ordinal, name, unnest(geometry) AS rings, unnest(range(len(geometry))) AS part FROM regions),
rings AS (SELECT ordinal, part, unnest(rings) AS ring FROM parts),
idx AS (SELECT ordinal, part, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings),
edges AS (SELECT ordinal, part, ring[i][1] AS x1, ring[i][2] AS y1,
                 ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2 FROM idx),
boxes AS (SELECT ordinal, part, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
                 min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax FROM edges GROUP BY ordinal, part)
"""


def _inside(src: str) -> str:
    return f"""
, cand_{src} AS (SELECT p.point_id, p.lng, p.lat, b.ordinal, b.part FROM {src} p JOIN boxes b
                 ON p.lng BETWEEN b.xmin AND b.xmax AND p.lat BETWEEN b.ymin AND b.ymax),
test_{src} AS (
  SELECT c.point_id, c.ordinal, c.part,
         bool_or((e.x2 - e.x1) * (c.lat - e.y1) - (e.y2 - e.y1) * (c.lng - e.x1) = 0
                 AND c.lng BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_border,
         count(*) FILTER (WHERE (e.y1 > c.lat) <> (e.y2 > c.lat)
                 AND c.lng < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) AS crossings
  FROM cand_{src} c JOIN edges e ON e.ordinal = c.ordinal AND e.part = c.part
  GROUP BY c.point_id, c.ordinal, c.part),
assigned_{src} AS (SELECT point_id, min(ordinal) AS ordinal FROM test_{src}
                   WHERE NOT on_border AND crossings % 2 = 1 GROUP BY point_id)
"""


def _totals_sql(src: str) -> str:
    return _POINTS + _inside(src) + f"""
SELECT r.name AS state, sum(p.widgets) AS total_widgets
FROM {src} p JOIN assigned_{src} a ON p.point_id = a.point_id JOIN regions r ON r.ordinal = a.ordinal
GROUP BY r.name
"""


STATE_TOTALS_SQL = _totals_sql("kept")
STATE_TOTALS_TRIM_BOTH_SQL = _totals_sql("kept_both")

POINT_REGION_ASSIGNMENT_SQL = _POINTS + _inside("valid") + """
SELECT p.point_id, CAST(a.ordinal AS INTEGER) AS ordinal, r.name
FROM valid p LEFT JOIN assigned_valid a ON p.point_id = a.point_id LEFT JOIN regions r ON r.ordinal = a.ordinal
"""

UNASSIGNED_POINTS_SQL = _POINTS + _inside("valid") + """
SELECT p.point_id, p.lng, p.lat, p.widgets
FROM valid p WHERE p.point_id NOT IN (SELECT point_id FROM assigned_valid)
"""

REGION_POINT_TOTALS_LEFT_SQL = _POINTS + _inside("kept") + """
SELECT r.name AS state, CAST(count(*) AS BIGINT) AS points, sum(p.widgets) AS total_widgets
FROM kept p LEFT JOIN assigned_kept a ON p.point_id = a.point_id LEFT JOIN regions r ON r.ordinal = a.ordinal
GROUP BY r.name
"""

WIDGET_TRIM_SQL = _POINTS + """
SELECT w.point_id, w.lng, w.lat, w.widgets FROM w, cut WHERE w.widgets <= cut.hi
"""

INVALID_POINTS_QUARANTINE_SQL = """
WITH pts AS (SELECT DISTINCT point_id, lng, lat, widgets FROM points)
SELECT point_id,
       CASE WHEN lng IS NULL OR lat IS NULL OR (isnan(lng) OR lower(CAST(lng AS VARCHAR)) LIKE '%nan%') OR (isnan(lat) OR lower(CAST(lat AS VARCHAR)) LIKE '%nan%') THEN 'coordinates'
            WHEN lng < -180 OR lng > 180 OR lat < -90 OR lat > 90 THEN 'range'
            WHEN widgets IS NULL OR (isnan(widgets) OR lower(CAST(widgets AS VARCHAR)) LIKE '%nan%') THEN 'widgets' END AS reason
FROM pts
WHERE (lng IS NULL OR lat IS NULL OR (isnan(lng) OR lower(CAST(lng AS VARCHAR)) LIKE '%nan%') OR (isnan(lat) OR lower(CAST(lat AS VARCHAR)) LIKE '%nan%'))
   OR (lng < -180 OR lng > 180 OR lat < -90 OR lat > 90)
   OR (widgets IS NULL OR (isnan(widgets) OR lower(CAST(widgets AS VARCHAR)) LIKE '%nan%'))
"""


def _profile_sql(trimmed: str) -> str:
    return _POINTS + f"""
, t AS (SELECT w.widgets FROM w, cut WHERE {trimmed})
SELECT (SELECT avg(widgets) FROM w) AS raw_mean, (SELECT quantile_cont(widgets, 0.5) FROM w) AS raw_median,
       (SELECT quantile_cont(widgets, 0.75) - quantile_cont(widgets, 0.25) FROM w) AS raw_iqr,
       (SELECT min(widgets) FROM w) AS raw_min, (SELECT max(widgets) FROM w) AS raw_max,
       (SELECT lo FROM cut) AS cut_low, (SELECT hi FROM cut) AS cut_high,
       (SELECT avg(widgets) FROM t) AS trimmed_mean, (SELECT quantile_cont(widgets, 0.5) FROM t) AS trimmed_median,
       (SELECT quantile_cont(widgets, 0.75) - quantile_cont(widgets, 0.25) FROM t) AS trimmed_iqr,
       (SELECT CAST(count(*) AS BIGINT) FROM t) AS trimmed_rows
"""


WIDGET_PROFILE_SQL = _profile_sql("w.widgets <= cut.hi")
WIDGET_PROFILE_BOTH_SIDES_SQL = _profile_sql("w.widgets <= cut.hi AND w.widgets >= cut.lo")

_GEO = """
WITH g AS (SELECT point_id, fetched_at, response,
                  CASE WHEN json_valid(response) AND json_type(response) = 'ARRAY' THEN
                  from_json(response, '[{"types":["VARCHAR"],"address_components":[{"long_name":"VARCHAR"}]}]') END AS res
           FROM geocodes),
x AS (SELECT point_id, fetched_at, response, unnest(res) AS r, unnest(range(len(res))) AS result_index FROM g),
m AS (SELECT point_id, fetched_at, response, result_index, r.address_components[1].long_name AS state FROM x
      WHERE len(r.types) > 1 AND r.types[1] = 'administrative_area_level_1')
"""

GEOCODE_STATE_MATCHES_SQL = _GEO + """
SELECT point_id, fetched_at, CAST(result_index AS INTEGER) AS result_index, state FROM m
"""

GEOCODE_RESPONSE_REJECTS_SQL = """
SELECT point_id, fetched_at, CASE WHEN response IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM geocodes
WHERE response IS NULL OR NOT json_valid(response) OR json_type(response) <> 'ARRAY'
"""


def _geo_totals_sql(first_only: bool) -> str:
    pick = "WHERE result_index = first_index" if first_only else ""
    return """
WITH pts AS (SELECT DISTINCT point_id, CASE WHEN (isnan(widgets) OR lower(CAST(widgets AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE widgets END AS widgets FROM points),
w AS (SELECT * FROM pts WHERE widgets IS NOT NULL),
cut AS (SELECT quantile_cont(widgets, 0.995) AS hi FROM w),
kept AS (SELECT w.* FROM w, cut WHERE widgets <= cut.hi),
latest AS (SELECT point_id, response FROM (
             SELECT point_id, response,
                    row_number() OVER (PARTITION BY point_id ORDER BY fetched_at DESC, response ASC NULLS LAST) AS rn
             FROM geocodes) WHERE rn = 1),
parsed AS (SELECT point_id, CASE WHEN json_valid(response) AND json_type(response) = 'ARRAY' THEN
             from_json(response, '[{"types":["VARCHAR"],"address_components":[{"long_name":"VARCHAR"}]}]') END AS res
           FROM latest),
x AS (SELECT point_id, unnest(res) AS r, unnest(range(len(res))) AS result_index FROM parsed),
m AS (SELECT point_id, result_index, r.address_components[1].long_name AS state FROM x
      WHERE len(r.types) > 1 AND r.types[1] = 'administrative_area_level_1'),
mf AS (SELECT *, min(result_index) OVER (PARTITION BY point_id) AS first_index FROM m)
SELECT mf.state, sum(k.widgets) AS total_widgets
FROM kept k JOIN (SELECT * FROM mf """ + pick + """) mf ON mf.point_id = k.point_id
GROUP BY mf.state
"""


REGION_ASSIGNMENT_CROSSCHECK_SQL = _POINTS + _inside("valid") + _GEO.replace("WITH g", ", g", 1) + """
, latest AS (SELECT DISTINCT ON (point_id) point_id, fetched_at, response FROM geocodes ORDER BY point_id, fetched_at DESC, response ASC NULLS LAST),
named AS (SELECT l.point_id, (SELECT arg_min(coalesce(m.state, ''), m.result_index) FROM m
                              WHERE m.point_id = l.point_id AND m.fetched_at = l.fetched_at AND m.response = l.response) AS state FROM latest l)
SELECT nfc_normalize(r.name) AS boundary_state, nfc_normalize(n.state) AS geocoded_state,
       count(*) AS points, sum(coalesce(p.widgets, 0)) AS widgets
FROM pts p JOIN named n USING (point_id) LEFT JOIN assigned_valid a USING (point_id) LEFT JOIN regions r ON r.ordinal = a.ordinal
GROUP BY ALL
"""

GEOCODE_STATE_TOTALS_SQL = _geo_totals_sql(False)
GEOCODE_FIRST_MATCH_TOTALS_SQL = _geo_totals_sql(True)

STATE_CODE_LOOKUP_SQL = """
SELECT r.name, c.code FROM regions r LEFT JOIN state_codes c ON c.name = r.name
"""

_MAP = STATE_TOTALS_SQL.replace("SELECT r.name AS state, sum(p.widgets) AS total_widgets", ", totals AS (SELECT r.name AS state, sum(p.widgets) AS total_widgets", 1) + """)
, mv AS (SELECT t.state, c.code, t.total_widgets / 1000000.0 AS total_millions
         FROM totals t LEFT JOIN state_codes c ON c.name = t.state),
br AS (SELECT quantile_cont(total_millions, [0.3, 0.6, 0.75, 0.9, 0.95, 0.99]) AS b FROM mv)
"""

CHOROPLETH_TABLE_SQL = _MAP + """
SELECT mv.state, mv.code, mv.total_millions,
       CAST(len(list_filter(br.b, lambda x: x <= mv.total_millions)) AS INTEGER) AS class
FROM mv, br
"""

QUANTILE_CLASS_BREAKS_SQL = _MAP + """
SELECT unnest([0.0, 0.3, 0.6, 0.75, 0.9, 0.95, 0.99, 1.0]) AS p,
       unnest(quantile_cont(total_millions, [0.0, 0.3, 0.6, 0.75, 0.9, 0.95, 0.99, 1.0])) AS break_value
FROM mv
"""

REGION_MAP_FEATURES_SQL = CHOROPLETH_TABLE_SQL.replace("""SELECT mv.state, mv.code, mv.total_millions,
       CAST(len(list_filter(br.b, lambda x: x <= mv.total_millions)) AS INTEGER) AS class
FROM mv, br
""", """, ch AS (SELECT mv.state, mv.code, mv.total_millions,
       CAST(len(list_filter(br.b, lambda x: x <= mv.total_millions)) AS INTEGER) AS class FROM mv, br)
SELECT r.id, r.name, ch.total_millions, ch.class FROM regions r LEFT JOIN ch ON ch.code = r.id
""")
