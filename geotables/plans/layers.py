"""Map layers: styled relation lines, source points, the entity point layer, manifests.

Whole-table statistics (the strength range used for widths) come from one
small aggregate over the strength column whose two numbers are used as
literals; no cross join and no global window.  Category ranks and feature ids
come from :mod:`geotables.operators.positions`, which numbers rows without
sending them through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.functions.geojson import JSON_KEEP_NULLS
from geotables.functions.geometry import (
    line_bbox,
    line_centroid,
    line_coordinates,
    line_xy,
    point_xy,
    web_mercator_xy,
    with_srid,
)
from geotables.functions.numbers import finite_or_null, is_number, parse_number, parse_slash_date
from geotables.functions.styling import (
    divided_weight,
    minmax_weight,
    palette_color,
    style,
)
from geotables.operators.positions import (
    attach_categories,
    categories_first_seen,
    with_group_positions,
    with_positions,
)
from geotables.plans.sql import (
    CATEGORIES_SQL,
    MEANS_SQL,
    ONE_ATTRIBUTE_ROW_SQL,
    minmax_weight as minmax_sql,
    num,
    palette,
    slash_date,
)

# The relation map's fixed view: centre (lat, long) and zoom.
RELATION_VIEW_CENTER = (35.6814279, 139.7671784)
RELATION_VIEW_ZOOM = 12
# The point map's zoom; its centre is computed from the points.
POINT_VIEW_ZOOM = 10

LOC_LAYER = "loc"
ENTITY_LAYER = "id"


# ---------------------------------------------------------------- relations


def relation_categories(relations: DataFrame) -> DataFrame:
    """Distinct relation types (null is one) with first edge_no and 0-based category index."""
    return categories_first_seen(
        relations.select("type", "edge_no"), "type", "edge_no", first_name="first_edge_no"
    )


def with_palette(relations: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Attach ``layer_order`` (the category index) and its palette ``color`` to every relation row.

    ``categories`` may be passed when the caller already ranked the types.
    """
    cats = (categories if categories is not None else relation_categories(relations)).select(
        "type", F.col("category_index").alias("layer_order"), palette_color("category_index").alias("color")
    )
    return attach_categories(relations, cats, "type", ["layer_order", "color"])


def strength_range(relations: DataFrame) -> tuple[F.Column, F.Column]:
    """The smallest and largest non-null strength of the whole table, as literals.

    One aggregate over the strength column alone (partial per task, then one
    row) runs once; its two numbers are used as literals, so the width
    expression, which refers to them several times, does not repeat the
    aggregation per reference.
    """
    row = relations.select("relation").agg(F.min("relation").alias("lo"), F.max("relation").alias("hi")).first()
    return F.lit(row["lo"]).cast("long"), F.lit(row["hi"]).cast("long")


def with_weight(relations: DataFrame, name: str = "weight", range_of: DataFrame | None = None) -> DataFrame:
    """Strength scaled to a line width from 1 to 11 over the whole table.

    ``range_of`` is the table the range is taken over when ``relations`` is a
    derived frame (the raw table prunes to one column at the scan).
    """
    lo, hi = strength_range(range_of if range_of is not None else relations)
    return relations.withColumn(name, minmax_weight("relation", lo, hi))


def with_feature_ids(df: DataFrame, order_by: str = "edge_no", name: str = "feature_id") -> DataFrame:
    """Dense 0-based position by ``order_by`` as text."""
    return with_positions(df, [order_by], name="_fid").withColumn(name, F.col("_fid").cast("string")).drop("_fid")


LINE_COLUMNS = ("edge_no", "type", "relation", "source_lat", "source_long", "target_lat", "target_long")
NODE_COLUMNS = ("edge_no", "source_id", "target_type", "source_lat", "source_long")


def styled_lines(
    relations: DataFrame,
    positioned: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """:func:`relation_layers` with each line's ``relation``.

    ``positioned`` (relations with ``feature_id``) and ``categories`` may be
    passed when the caller builds several layers from the same ranking.
    """
    positioned = positioned if positioned is not None else with_feature_ids(relations.select(*LINE_COLUMNS))
    return _as_lines(with_weight(with_palette(positioned, categories), range_of=relations))


def _as_lines(styled: DataFrame, *more: str) -> DataFrame:
    """Relations with order, color, weight and id as rows of their layers."""
    x0, y0, x1, y1 = line_xy("source_long", "source_lat", "target_long", "target_lat")
    return styled.select(
        *more,
        "edge_no",
        F.col("type").alias("layer"),
        F.col("layer_order").cast("int").alias("layer_order"),
        "feature_id",
        "color",
        "weight",
        x0.alias("x0"),
        y0.alias("y0"),
        x1.alias("x1"),
        y1.alias("y1"),
        "relation",
    )


def relation_layers(relations: DataFrame) -> DataFrame:
    """Every relation as a styled line in the layer of its type."""
    return styled_lines(relations).drop("relation")


def relation_layers_by_month(relations: DataFrame, dates: DataFrame) -> DataFrame:
    """:func:`styled_lines` of every month, each styled from the relations observed in it alone.

    Relations without a real day of observation are left out.  Positions and ranks are
    taken over all months at once and then counted from each month's first, so a month
    with most of the relations is shared by many tasks.
    """
    month = F.trunc(parse_slash_date("observed_on"), "month")
    observed = dates.select("edge_no", month.alias("month")).where("month is not null")
    dated = relations.select(*LINE_COLUMNS).join(observed, "edge_no")
    positioned = with_group_positions(dated, ["month"], ["edge_no"], "feature_id")
    firsts = positioned.groupBy("month", "type").agg(F.min("edge_no").alias("first_edge_no"))
    ranked = with_group_positions(firsts, ["month"], ["first_edge_no"], "layer_order")
    ranked = ranked.select(F.struct("month", "type").alias("_kind"), "layer_order")
    ranges = positioned.groupBy("month").agg(F.min("relation").alias("_lo"), F.max("relation").alias("_hi"))
    styled = attach_categories(positioned.withColumn("_kind", F.struct("month", "type")), ranked, "_kind", ["layer_order"])
    return _as_lines(
        attach_categories(styled, ranges, "month", ["_lo", "_hi"]).withColumns({
            "feature_id": F.col("feature_id").cast("string"),
            "color": palette_color("layer_order"),
            "weight": minmax_weight("relation", F.col("_lo"), F.col("_hi")),
        }),
        "month",
    )


def source_node_layer(relations: DataFrame, positioned: DataFrame | None = None) -> DataFrame:
    """The ``loc`` layer: one point per relation at its source, repeats kept."""
    x, y = point_xy("source_long", "source_lat")
    positioned = positioned if positioned is not None else with_feature_ids(relations.select(*NODE_COLUMNS))
    return positioned.select(
        "edge_no", "feature_id", "source_id", "target_type", "source_lat", "source_long",
        x.alias("x"), y.alias("y"),
    )


def layer_manifest(
    relations: DataFrame,
    center: tuple[float, float] = RELATION_VIEW_CENTER,
    zoom: int = RELATION_VIEW_ZOOM,
    categories: DataFrame | None = None,
) -> DataFrame:
    """The relation map's layers in order with feature counts and bounds, plus the fixed view."""
    cats = categories if categories is not None else relation_categories(relations)
    bx0, by0, bx1, by1 = line_bbox("source_long", "source_lat", "target_long", "target_lat")
    per_type = relations.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.min(bx0).alias("min_x"),
        F.min(by0).alias("min_y"),
        F.max(bx1).alias("max_x"),
        F.max(by1).alias("max_y"),
    )
    type_layers = attach_categories(per_type, cats.select("type", "category_index"), "type", ["category_index"]).select(
        F.col("type").alias("layer"),
        F.col("category_index").cast("int").alias("layer_order"),
        "n_features", "min_x", "min_y", "max_x", "max_y",
    )
    px, py = point_xy("source_long", "source_lat")
    n_types = cats.agg(F.count(F.lit(1))).scalar()
    loc = relations.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.min(px).alias("min_x"),
        F.min(py).alias("min_y"),
        F.max(px).alias("max_x"),
        F.max(py).alias("max_y"),
    ).select(
        F.lit(LOC_LAYER).alias("layer"),
        n_types.cast("int").alias("layer_order"),
        "n_features", "min_x", "min_y", "max_x", "max_y",
    )
    return type_layers.unionByName(loc).select(
        "*",
        F.lit(center[0]).alias("center_lat"),
        F.lit(center[1]).alias("center_long"),
        F.lit(zoom).cast("int").alias("zoom"),
    )


def palette_by_category(relations: DataFrame) -> DataFrame:
    return with_palette(relations.select("edge_no", "type")).select("edge_no", "type", "color")


def feature_ids(relations: DataFrame) -> DataFrame:
    return with_feature_ids(relations.select("edge_no")).select("edge_no", "feature_id")


def minmax_weights(relations: DataFrame) -> DataFrame:
    return with_weight(relations.select("edge_no", "relation")).select("edge_no", "relation", "weight")


def value_range(relations: DataFrame) -> DataFrame:
    return relations.agg(F.min("relation").alias("min_relation"), F.max("relation").alias("max_relation"))


def categories(relations: DataFrame) -> DataFrame:
    return relation_categories(relations).select("type", "first_edge_no", "category_index")


def feature_styles(relations: DataFrame) -> DataFrame:
    """Each relation line's style record: palette colour by type and min-max width."""
    styled = with_weight(with_palette(relations.select("edge_no", "type", "relation")))
    return styled.select("edge_no", style("color", "weight").alias("style"))


def lookup_colors(relations: DataFrame, type_styles: DataFrame) -> DataFrame:
    """Each relation's colour from the fixed type-colour table (exact type text), else null.

    The type table is small and does not grow; adaptive execution broadcasts it
    once its measured size is known.
    """
    styles = type_styles.select(F.col("type").alias("_t"), "color")
    return relations.select("edge_no", "type").join(
        styles, F.col("type") == F.col("_t"), "left"
    ).select("edge_no", "type", "color")


def fixed_styles(relations: DataFrame, type_styles: DataFrame, divisor: float = 10.0) -> DataFrame:
    """The alternative styling: fixed colour per type and width ``relation / divisor``."""
    styles = type_styles.select(F.col("type").alias("_t"), "color")
    weighted = relations.select("edge_no", "type", divided_weight("relation", divisor).alias("weight"))
    return weighted.join(styles, F.col("type") == F.col("_t"), "left").select("edge_no", "color", "weight")


def type_strength_summary(relations: DataFrame) -> DataFrame:
    """Per type: edges, total and mean strength, and the colour of its layer."""
    per_type = relations.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.sum("relation").alias("sum_relation"),
        F.avg("relation").alias("mean_relation"),
    )
    cats = relation_categories(relations).select("type", palette_color("category_index").alias("color"))
    return attach_categories(per_type, cats, "type", ["color"]).select(
        "type", "n_edges", "sum_relation", "mean_relation", "color"
    )


def filter_by_type(relations: DataFrame, type_value: str = "A->B") -> DataFrame:
    """Relation rows whose type equals ``type_value`` exactly."""
    return relations.where(F.col("type") == F.lit(type_value)).select(
        "edge_no", "source_id", "target_id", "type", "relation"
    )


def project_source_columns(relations: DataFrame) -> DataFrame:
    return relations.select("edge_no", "source_id", "target_type", "source_lat", "source_long")


def line_coordinates_of(relations: DataFrame) -> DataFrame:
    return relations.select(
        "edge_no",
        line_coordinates("source_long", "source_lat", "target_long", "target_lat").alias("coordinates"),
    )


def source_points_with_srid(relations: DataFrame, srid: int = 4326) -> DataFrame:
    x, y, s = with_srid("source_long", "source_lat", srid)
    return relations.select("edge_no", x.alias("x"), y.alias("y"), s.alias("srid"))


def line_centroids(relations: DataFrame) -> DataFrame:
    cx, cy = line_centroid("source_long", "source_lat", "target_long", "target_lat")
    return relations.select("edge_no", cx.alias("cx"), cy.alias("cy"))


def line_bboxes(relations: DataFrame) -> DataFrame:
    x0, y0, x1, y1 = line_bbox("source_long", "source_lat", "target_long", "target_lat")
    return relations.select("edge_no", x0.alias("min_x"), y0.alias("min_y"), x1.alias("max_x"), y1.alias("max_y"))


# ---------------------------------------------------------------- entities


def summary_points(summary: DataFrame) -> DataFrame:
    """Summary rows with ``x``/``y`` parsed from the text coordinates (null unless both are numbers)."""
    both = is_number("long") & is_number("lat")
    return summary.withColumns({
        "x": F.when(both, parse_number("long")),
        "y": F.when(both, parse_number("lat")),
    })


def points_from_text(attributes: DataFrame) -> DataFrame:
    """Attribute rows with a point from their text longitude and latitude."""
    return summary_points(attributes.select("id", "lat", "long")).select("id", "lat", "long", "x", "y")


def web_mercator_points(attributes: DataFrame) -> DataFrame:
    """Attribute rows projected to Web Mercator metres (null when not projectable)."""
    pts = summary_points(attributes.select("id", "lat", "long"))
    mx, my = web_mercator_xy("x", "y")
    return pts.select("id", "lat", "long", mx.alias("x"), my.alias("y"))


def entity_popup(id_col: str = "id", value_col: str = "value1") -> F.Column:
    """The entity popup: ID as text and VALUE1 as a number, in that order."""
    return F.to_json(
        F.struct(F.col(id_col).alias("ID"), finite_or_null(F.col(value_col)).alias("VALUE1")),
        JSON_KEEP_NULLS,
    )


def popups(summary: DataFrame) -> DataFrame:
    return summary.select("workbook", "sheet_row", entity_popup().alias("popup"))


def entity_layer(summary: DataFrame) -> DataFrame:
    """The summary as the point layer ``id`` with dense feature ids by (workbook, sheet_row)."""
    pts = summary_points(summary)
    ranked = with_positions(pts, ["workbook", "sheet_row"], name="_fid")
    return ranked.select(
        F.lit(ENTITY_LAYER).alias("layer"),
        F.col("_fid").cast("string").alias("feature_id"),
        "workbook", "sheet_row", "id", "x", "y",
        entity_popup().alias("popup"),
    )


def layer_center(summary: DataFrame, zoom: int = POINT_VIEW_ZOOM) -> DataFrame:
    """Plain mean of the points' latitudes and longitudes, in degrees."""
    pts = summary_points(summary)
    return pts.agg(
        F.avg("y").alias("center_lat"),
        F.avg("x").alias("center_long"),
        F.count("x").alias("n_points"),
    ).withColumn("zoom", F.lit(zoom).cast("int"))


def mercator_layer_center(summary: DataFrame) -> DataFrame:
    """Centre of the points in Web Mercator metres."""
    pts = summary_points(summary)
    mx, my = web_mercator_xy("x", "y")
    proj = pts.select(mx.alias("mx"), my.alias("my"))
    return proj.agg(
        F.avg("mx").alias("center_x"), F.avg("my").alias("center_y"), F.count("mx").alias("n_points")
    )


def point_layer_manifest(summary: DataFrame, zoom: int = POINT_VIEW_ZOOM) -> DataFrame:
    """The point map's manifest: the ``id`` layer's bounds, computed centre and zoom."""
    pts = summary_points(summary)
    return pts.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.min("x").alias("min_x"),
        F.min("y").alias("min_y"),
        F.max("x").alias("max_x"),
        F.max("y").alias("max_y"),
        F.avg("y").alias("center_lat"),
        F.avg("x").alias("center_long"),
    ).select(
        F.lit(ENTITY_LAYER).alias("layer"),
        F.lit(0).cast("int").alias("layer_order"),
        "n_features", "min_x", "min_y", "max_x", "max_y", "center_lat", "center_long",
        F.lit(zoom).cast("int").alias("zoom"),
    )


# ---------------------------------------------------------------- reference SQL

_LINE_OK = "(source_long IS NOT NULL AND source_lat IS NOT NULL AND target_long IS NOT NULL AND target_lat IS NOT NULL)"

CATEGORIES_FIRST_SEEN_SQL = CATEGORIES_SQL

PALETTE_BY_CATEGORY_SQL = f"""
SELECT r.edge_no, r.type, {palette('c.category_index')} AS color
FROM relations r JOIN ({CATEGORIES_SQL}) c ON r.type IS NOT DISTINCT FROM c.type
"""

FEATURE_IDS_SQL = """
SELECT edge_no, CAST(row_number() OVER (ORDER BY edge_no) - 1 AS VARCHAR) AS feature_id FROM relations
"""

MINMAX_WEIGHT_SQL = f"""
SELECT edge_no, relation, {minmax_sql('relation')} AS weight FROM relations
"""

VALUE_RANGE_SQL = "SELECT min(relation) AS min_relation, max(relation) AS max_relation FROM relations"

RELATION_LAYERS_SQL = f"""
SELECT r.edge_no, r.type AS layer, c.category_index AS layer_order,
  CAST(row_number() OVER (ORDER BY r.edge_no) - 1 AS VARCHAR) AS feature_id,
  {palette('c.category_index')} AS color,
  {minmax_sql('r.relation')} AS weight,
  CASE WHEN {_LINE_OK} THEN source_long END AS x0,
  CASE WHEN {_LINE_OK} THEN source_lat END AS y0,
  CASE WHEN {_LINE_OK} THEN target_long END AS x1,
  CASE WHEN {_LINE_OK} THEN target_lat END AS y1
FROM relations r JOIN ({CATEGORIES_SQL}) c ON r.type IS NOT DISTINCT FROM c.type
"""

RELATION_LAYERS_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT r.*, CAST(date_trunc('month', {slash_date('d.observed_on')}) AS DATE) AS month
  FROM relations r JOIN relation_dates d ON r.edge_no = d.edge_no
  WHERE {slash_date('d.observed_on')} IS NOT NULL
), c AS (
  SELECT month, type, CAST(row_number() OVER (PARTITION BY month ORDER BY min(edge_no)) - 1 AS INTEGER) AS category_index
  FROM r GROUP BY month, type
), m AS (SELECT month, CAST(min(relation) AS DOUBLE) AS lo, CAST(max(relation) AS DOUBLE) AS hi FROM r GROUP BY month)
SELECT r.month, r.edge_no, r.type AS layer, c.category_index AS layer_order,
  CAST(row_number() OVER (PARTITION BY r.month ORDER BY r.edge_no) - 1 AS VARCHAR) AS feature_id,
  {palette('c.category_index')} AS color,
  CASE WHEN relation IS NULL THEN NULL WHEN hi = lo THEN 1.0 ELSE (relation - lo) / (hi - lo) * 10.0 + 1.0 END AS weight,
  CASE WHEN {_LINE_OK} THEN source_long END AS x0,
  CASE WHEN {_LINE_OK} THEN source_lat END AS y0,
  CASE WHEN {_LINE_OK} THEN target_long END AS x1,
  CASE WHEN {_LINE_OK} THEN target_lat END AS y1
FROM r JOIN c ON r.month = c.month AND r.type IS NOT DISTINCT FROM c.type JOIN m ON r.month = m.month
"""

SOURCE_NODE_LAYER_SQL = """
SELECT edge_no, CAST(row_number() OVER (ORDER BY edge_no) - 1 AS VARCHAR) AS feature_id,
  source_id, target_type, source_lat, source_long,
  CASE WHEN source_long IS NOT NULL AND source_lat IS NOT NULL THEN source_long END AS x,
  CASE WHEN source_long IS NOT NULL AND source_lat IS NOT NULL THEN source_lat END AS y
FROM relations
"""

LAYER_MANIFEST_SQL = f"""
WITH c AS ({CATEGORIES_SQL}),
t AS (
  SELECT r.type AS layer, c.category_index AS layer_order, count(*) AS n_features,
    min(CASE WHEN {_LINE_OK} THEN least(source_long, target_long) END) AS min_x,
    min(CASE WHEN {_LINE_OK} THEN least(source_lat, target_lat) END) AS min_y,
    max(CASE WHEN {_LINE_OK} THEN greatest(source_long, target_long) END) AS max_x,
    max(CASE WHEN {_LINE_OK} THEN greatest(source_lat, target_lat) END) AS max_y
  FROM relations r JOIN c ON r.type IS NOT DISTINCT FROM c.type
  GROUP BY r.type, c.category_index
),
l AS (
  SELECT 'loc' AS layer, CAST((SELECT count(*) FROM c) AS INTEGER) AS layer_order, count(*) AS n_features,
    min(CASE WHEN source_lat IS NOT NULL THEN source_long END) AS min_x,
    min(CASE WHEN source_long IS NOT NULL THEN source_lat END) AS min_y,
    max(CASE WHEN source_lat IS NOT NULL THEN source_long END) AS max_x,
    max(CASE WHEN source_long IS NOT NULL THEN source_lat END) AS max_y
  FROM relations
)
SELECT *, 35.6814279 AS center_lat, 139.7671784 AS center_long, 12 AS zoom FROM (SELECT * FROM t UNION ALL SELECT * FROM l) u
"""

FEATURE_STYLE_SQL = f"""
SELECT r.edge_no, {{'color': {palette('c.category_index')}, 'weight': {minmax_sql('r.relation')}}} AS style
FROM relations r JOIN ({CATEGORIES_SQL}) c ON r.type IS NOT DISTINCT FROM c.type
"""

LOOKUP_CATEGORY_SQL = """
SELECT r.edge_no, r.type, s.color FROM relations r LEFT JOIN type_styles s ON r.type = s.type
"""

FIXED_STYLE_SQL = """
SELECT r.edge_no, s.color, CAST(r.relation AS DOUBLE) / 10.0 AS weight
FROM relations r LEFT JOIN type_styles s ON r.type = s.type
"""

TYPE_STRENGTH_SUMMARY_SQL = f"""
SELECT r.type, count(*) AS n_edges, sum(r.relation) AS sum_relation, avg(r.relation) AS mean_relation,
  {palette('any_value(c.category_index)')} AS color
FROM relations r JOIN ({CATEGORIES_SQL}) c ON r.type IS NOT DISTINCT FROM c.type
GROUP BY r.type
"""

FILTER_BY_TYPE_SQL = """
SELECT edge_no, source_id, target_id, type, relation FROM relations WHERE type = 'A->B'
"""

PROJECT_COLUMNS_SQL = "SELECT edge_no, source_id, target_type, source_lat, source_long FROM relations"

LINES_FROM_ENDPOINTS_SQL = f"""
SELECT edge_no, CASE WHEN {_LINE_OK} THEN [[source_long, source_lat], [target_long, target_lat]] END AS coordinates
FROM relations
"""

ASSIGN_CRS_SQL = """
SELECT edge_no,
  CASE WHEN source_long IS NOT NULL AND source_lat IS NOT NULL THEN source_long END AS x,
  CASE WHEN source_long IS NOT NULL AND source_lat IS NOT NULL THEN source_lat END AS y,
  CASE WHEN source_long IS NOT NULL AND source_lat IS NOT NULL THEN 4326 END AS srid
FROM relations
"""

CENTROID_XY_SQL = f"""
SELECT edge_no,
  CASE WHEN {_LINE_OK} THEN (source_long + target_long) / 2 END AS cx,
  CASE WHEN {_LINE_OK} THEN (source_lat + target_lat) / 2 END AS cy
FROM relations
"""

FEATURE_BBOX_SQL = f"""
SELECT edge_no,
  CASE WHEN {_LINE_OK} THEN least(source_long, target_long) END AS min_x,
  CASE WHEN {_LINE_OK} THEN least(source_lat, target_lat) END AS min_y,
  CASE WHEN {_LINE_OK} THEN greatest(source_long, target_long) END AS max_x,
  CASE WHEN {_LINE_OK} THEN greatest(source_lat, target_lat) END AS max_y
FROM relations
"""

POINTS_FROM_XY_SQL = f"""
SELECT id, lat, long,
  CASE WHEN {num('lat')} IS NOT NULL AND {num('long')} IS NOT NULL THEN {num('long')} END AS x,
  CASE WHEN {num('lat')} IS NOT NULL AND {num('long')} IS NOT NULL THEN {num('lat')} END AS y
FROM attributes
"""

_MERC_OK = f"({num('lat')} IS NOT NULL AND {num('long')} IS NOT NULL AND {num('lat')} > -90 AND {num('lat')} < 90)"

TO_WEB_MERCATOR_SQL = f"""
SELECT id, lat, long,
  CASE WHEN {_MERC_OK} THEN 6378137.0 * radians({num('long')}) END AS x,
  CASE WHEN {_MERC_OK} THEN 6378137.0 * ln(tan(pi() / 4 + radians({num('lat')}) / 2)) END AS y
FROM attributes
"""

_SUMMARY_SQL = f"""
SELECT r.workbook, r.sheet_row, r.id, r.name, a.lat, a.long, m.value1, m.value2
FROM roster r
LEFT JOIN ({ONE_ATTRIBUTE_ROW_SQL}) a ON r.id = a.id
LEFT JOIN ({MEANS_SQL}) m ON r.id = m.id
"""

_SUMMARY_POINTS_SQL = f"""
SELECT *,
  CASE WHEN {num('lat')} IS NOT NULL AND {num('long')} IS NOT NULL THEN {num('long')} END AS x,
  CASE WHEN {num('lat')} IS NOT NULL AND {num('long')} IS NOT NULL THEN {num('lat')} END AS y
FROM ({_SUMMARY_SQL}) s
"""

ENTITY_LAYER_SQL = f"""
SELECT 'id' AS layer,
  CAST(row_number() OVER (ORDER BY workbook, sheet_row) - 1 AS VARCHAR) AS feature_id,
  workbook, sheet_row, id, x, y,
  to_json({{'ID': id, 'VALUE1': value1}}) AS popup
FROM ({_SUMMARY_POINTS_SQL}) p
"""

POPUP_FIELDS_SQL = f"""
SELECT workbook, sheet_row, to_json({{'ID': id, 'VALUE1': value1}}) AS popup FROM ({_SUMMARY_SQL}) s
"""

LAYER_CENTER_SQL = f"""
SELECT avg(y) AS center_lat, avg(x) AS center_long, count(x) AS n_points, 10 AS zoom
FROM ({_SUMMARY_POINTS_SQL}) p
"""

MERCATOR_LAYER_CENTER_SQL = f"""
WITH p AS (
  SELECT CASE WHEN y > -90 AND y < 90 THEN 6378137.0 * radians(x) END AS mx,
         CASE WHEN y > -90 AND y < 90 THEN 6378137.0 * ln(tan(pi() / 4 + radians(y) / 2)) END AS my
  FROM ({_SUMMARY_POINTS_SQL}) s
)
SELECT avg(mx) AS center_x, avg(my) AS center_y, count(mx) AS n_points FROM p
"""

POINT_LAYER_MANIFEST_SQL = f"""
SELECT 'id' AS layer, 0 AS layer_order, count(*) AS n_features,
  min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
  avg(y) AS center_lat, avg(x) AS center_long, 10 AS zoom
FROM ({_SUMMARY_POINTS_SQL}) p
"""
