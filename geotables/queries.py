"""Named jobs over a folder of input tables.

Every function here takes ``(spark, root)``: a session and the folder that holds
the input tables as ``<name>.parquet``.  Each reads whole tables, builds its
result with the operators and plans of the package and returns a lazy
DataFrame (jobs that write products write them first and return what they
read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotables import tables as T
from geotables.operators import files as daily
from geotables.operators.exact_means import exact_means
from geotables.operators.graph import connected_components
from geotables.operators.relational import (
    distinct_keys as _distinct_keys,
    enrich,
    enrich_with_all,
    head_rows as _head_rows,
    left_join_mapped_keys as _left_join_mapped_keys,
    with_literal as _with_literal,
)
from geotables.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group
from geotables.plans import comparisons, layers, summary
from geotables.plans import daily as daily_products
from geotables.plans import late as daily_late
from geotables.plans import history, reports, suggestions, versions
from geotables.session import join_path, reliable_checkpoint, scratch_folder
from geotables.sinks.products import new_run_id


# ------------------------------------------------------------ summary family


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    """For every roster row: coordinates of the entity and the mean of each measured value."""
    return summary.entity_summary(T.roster(spark, root), T.attributes(spark, root), T.measurements(spark, root))


def entity_summary_from_daily(spark: SparkSession, root: str) -> DataFrame:
    """The entity summary with means over the current, well-formed daily files."""
    return summary.entity_summary_from_daily(
        T.roster(spark, root), T.attributes(spark, root), T.daily_files(spark, root), T.daily_rows(spark, root)
    )


def mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each measured value per measurement ID."""
    return summary.mean_by_id(T.measurements(spark, root))


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per-ID means ordered by ID text (nulls first), with each row's position."""
    return summary.sorted_means(T.measurements(spark, root))


def daily_entity_means(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and day: mean values and line count."""
    return summary.daily_entity_means(T.measurements(spark, root))


def cast_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measurement values as doubles with a count of non-numeric cells per line."""
    return summary.cast_measurements(T.measurements(spark, root))


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One whole attribute row per ID."""
    return summary.attribute_per_id(T.attributes(spark, root))


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """The distinct roster IDs (exact text; null is one value)."""
    return _distinct_keys(T.roster(spark, root), ["id"])


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five measurement lines by line number."""
    return _head_rows(T.measurements(spark, root), ["line_no"], 5)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Measurement lines stacked with the lines of every daily file that has the expected header."""
    m = T.measurements(spark, root).select(F.lit("measurements").alias("origin"), "line_no", *T.CELL_COLUMNS)
    files = T.daily_files(spark, root).where(F.col("header") == F.lit(T.EXPECTED_DAILY_HEADER)).select("file_id")
    d = T.daily_rows(spark, root).join(files, "file_id").select(
        F.col("file_id").cast("string").alias("origin"), "line_no", *T.CELL_COLUMNS
    )
    return m.unionByName(d)


# The labelled column added to measurement lines: name "テスト" (test), value "ああああ".
LITERAL_COLUMN = ("テスト", "ああああ")


def with_literal(spark: SparkSession, root: str) -> DataFrame:
    """Measurement lines with a constant, non-ASCII labelled column."""
    lines = T.measurements(spark, root).select("line_no", *T.CELL_COLUMNS)
    return _with_literal(lines, *LITERAL_COLUMN)


def left_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Measurement lines left-joined to attribute rows on ID, clashing names suffixed ``_right``."""
    left = T.measurements(spark, root).select("line_no", "id", "lat", "long")
    right = T.attributes(spark, root).select("id", "lat", "long")
    return enrich(left, right, ["id"]).select("line_no", "id", "lat", "long", "lat_right", "long_right")


def enrich_several_tables(spark: SparkSession, root: str) -> DataFrame:
    """Measurement lines beside their entity's attribute row and the means of its values."""
    lines = T.measurements(spark, root).select("line_no", *T.CELL_COLUMNS)
    rights = [summary.attribute_per_id(T.attributes(spark, root)), summary.means_per_id(lines)]
    return enrich_with_all(lines, rights, ["id"]).select(
        "line_no", *T.CELL_COLUMNS, "lat_right", "long_right", "value1_right", "value2_right"
    )


def left_join_mapped_keys(spark: SparkSession, root: str) -> DataFrame:
    """Relations left-joined to attributes by source_id written as text."""
    rel = T.relations(spark, root).select("edge_no", "source_id")
    return _left_join_mapped_keys(rel, T.attributes(spark, root), ["source_id"], ["id"], ["lat", "long"]).select(
        "edge_no", "source_id", "lat", "long"
    )


# ------------------------------------------------------------ relation layers


def relation_layers(spark: SparkSession, root: str) -> DataFrame:
    """Relations as styled lines, one layer per type."""
    return layers.relation_layers(T.relations(spark, root))


def source_node_layer(spark: SparkSession, root: str) -> DataFrame:
    """The ``loc`` layer: one point per relation at its source."""
    return layers.source_node_layer(T.relations(spark, root))


def layer_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The relation map's layers, in order, with counts, bounds and the fixed view."""
    return layers.layer_manifest(T.relations(spark, root))


def palette_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each relation's palette colour by the first-seen rank of its type."""
    return layers.palette_by_category(T.relations(spark, root))


def feature_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each relation's 0-based position by edge_no, as text."""
    return layers.feature_ids(T.relations(spark, root))


def minmax_weight(spark: SparkSession, root: str) -> DataFrame:
    """Relation strength scaled to a width from 1 to 11 over the whole table."""
    return layers.minmax_weights(T.relations(spark, root))


def value_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest relation strength over the whole table."""
    return layers.value_range(T.relations(spark, root))


def categories_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Distinct relation types with their first edge_no and 0-based rank of first appearance."""
    return layers.categories(T.relations(spark, root))


def feature_style(spark: SparkSession, root: str) -> DataFrame:
    """Each relation line's style record: palette colour by type and min-max width."""
    return layers.feature_styles(T.relations(spark, root))


def lookup_category(spark: SparkSession, root: str) -> DataFrame:
    """Each relation's colour from the fixed type-colour table (null without an entry)."""
    return layers.lookup_colors(T.relations(spark, root), T.type_styles(spark, root))


def fixed_style(spark: SparkSession, root: str) -> DataFrame:
    """The fixed styling: colour from the type-colour table and width strength / 10."""
    return layers.fixed_styles(T.relations(spark, root), T.type_styles(spark, root))


def type_strength_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per relation type: edge count, total and mean strength, and its layer colour."""
    return layers.type_strength_summary(T.relations(spark, root))


def filter_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Relation rows whose type is exactly ``A->B``."""
    return layers.filter_by_type(T.relations(spark, root), "A->B")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Relation source ID, its type and coordinates for every row."""
    return layers.project_source_columns(T.relations(spark, root))


def lines_from_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each relation as the coordinates of a two-vertex line from source to target."""
    return layers.line_coordinates_of(T.relations(spark, root))


def assign_crs(spark: SparkSession, root: str) -> DataFrame:
    """Each relation's source point labelled EPSG:4326 without moving it (all null without a point)."""
    return layers.source_points_with_srid(T.relations(spark, root), 4326)


def centroid_xy(spark: SparkSession, root: str) -> DataFrame:
    """Midpoint of each relation line (null when a coordinate is missing)."""
    return layers.line_centroids(T.relations(spark, root))


def feature_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of each relation line (all null when a coordinate is missing)."""
    return layers.line_bboxes(T.relations(spark, root))


def relation_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the relation graph, ignoring direction."""
    return connected_components(T.relations(spark, root).select("source_id", "target_id"))


# ------------------------------------------------------------ entity layer


def points_from_xy(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows with x/y parsed from their text longitude and latitude."""
    return layers.points_from_text(T.attributes(spark, root))


def to_web_mercator(spark: SparkSession, root: str) -> DataFrame:
    """Attribute coordinates projected to Web Mercator metres."""
    return layers.web_mercator_points(T.attributes(spark, root))


def entity_layer(spark: SparkSession, root: str) -> DataFrame:
    """The summary as the point layer ``id``: dense feature ids, parsed points and an ID/VALUE1 popup."""
    return layers.entity_layer(entity_summary(spark, root))


def popup_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each summary row's popup object with ID and VALUE1."""
    return layers.popups(entity_summary(spark, root))


def layer_center(spark: SparkSession, root: str) -> DataFrame:
    """Map centre of the point layer: plain mean latitude and longitude of the summary's points."""
    return layers.layer_center(entity_summary(spark, root))


def mercator_layer_center(spark: SparkSession, root: str) -> DataFrame:
    """Map centre of the point layer computed in Web Mercator metres."""
    return layers.mercator_layer_center(entity_summary(spark, root))


def point_layer_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The point map's manifest: the ``id`` layer's count, bounds, computed centre and zoom."""
    return layers.point_layer_manifest(entity_summary(spark, root))


# ------------------------------------------------------------ daily files


def merge_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Current content of the daily folder, a re-delivered path replacing its earlier version.

    The listing is upserted into a current-files table keyed by path (with a
    record of the replaced versions) in a fresh output folder; the lines of the
    files in that table are returned.
    """
    out = scratch_folder(spark, "merge_daily_files")
    current = daily_products.upsert_current_files(spark, T.daily_files(spark, root), out, new_run_id())
    return daily_products.merged_lines(current, T.daily_rows(spark, root))


def align_files_to_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every usable current daily file aligned to the roster, written partitioned by file and read back."""
    files = T.daily_files(spark, root)
    aligned = daily.align_to_roster(daily.usable_files(files), T.daily_rows(spark, root), daily.roster_ids(T.roster(spark, root)))
    out = scratch_folder(spark, "align_files_to_roster")
    daily_products.write_aligned(spark, aligned, out, new_run_id())
    return daily_products.read_aligned(spark, out)


def align_files_to_map_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable daily file aligned to the relation map's source nodes by ID and position."""
    usable = daily.usable_files(T.daily_files(spark, root))
    return daily.align_to_map_nodes(usable, T.daily_rows(spark, root), daily.map_nodes(T.relations(spark, root)))


def file_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per usable daily file: lines, roster IDs covered and missed, and lines with unknown IDs."""
    files = T.daily_files(spark, root)
    return daily.file_coverage(daily.usable_files(files), T.daily_rows(spark, root), daily.roster_ids(T.roster(spark, root)))


def daily_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Daily files that are zero-byte, badly headed, header-only, replaced or copies of another path."""
    return daily.daily_file_issues(T.daily_files(spark, root), T.daily_rows(spark, root))


def approx_distinct_ids_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct non-null IDs in each listed daily file that has lines (HyperLogLog++)."""
    listed = T.daily_rows(spark, root).join(T.daily_files(spark, root).select("file_id"), "file_id", "left_semi")
    return approx_distinct_per_group(listed, ["file_id"], "id")


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of the numeric value1 cells per entity, with exact counts."""
    return approx_quantiles_per_group(T.measurements(spark, root), ["id"], "value1")


# ------------------------------------------------------------ validation


# ------------------------------------------------------------ products


# ------------------------------------------------------------ extra reports


def late_daily_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of usable current daily files dated more than seven days before their file's day."""
    return daily_late.late_lines(T.daily_files(spark, root), T.daily_rows(spark, root))


def relation_hubs(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: out- and in-degree and total strength over the relation table."""
    return reports.relation_hubs(T.relations(spark, root))


def entity_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per roster ID and day: usable current daily files and lines that carry it."""
    return reports.entity_daily_coverage(T.roster(spark, root), T.daily_files(spark, root), T.daily_rows(spark, root))


def strict_daily_values(spark: SparkSession, root: str) -> DataFrame:
    """Values of the usable daily files as doubles, without files that hold other text; a report names those."""
    files, rows = T.daily_files(spark, root), T.daily_rows(spark, root)
    report = join_path(scratch_folder(spark, "strict_daily_values"), "rejected_files")
    comparisons.rejected_files(files, rows).write.parquet(report)
    return comparisons.strict_daily_values(files, rows, spark.read.parquet(report))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each re-delivered daily file added or removed against the version before."""
    return comparisons.redelivery_changes(T.daily_files(spark, root), T.daily_rows(spark, root))


def measurement_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and day: whether the measurements and the daily files tell the same."""
    return comparisons.measurement_daily_reconciliation(
        T.measurements(spark, root), T.daily_files(spark, root), T.daily_rows(spark, root)
    )


# ------------------------------------------------------------ periods, tiles and files


def reproducible_means(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean of each measured value per ID, equal to the last bit in every run."""
    return exact_means(T.measurements(spark, root), ["id"], ["value1", "value2"])


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the stretches of days without a usable daily file."""
    return reports.delivery_gaps(T.daily_files(spark, root))


def map_versions(spark: SparkSession, root: str) -> DataFrame:
    """The relation map published after every month; the lines of the newest three versions, read back."""
    relations, dates = T.relations(spark, root), T.read_table(spark, root, "relation_dates")
    out = scratch_folder(spark, "map_versions")
    versions.publish_months(spark, relations, dates, out)
    kept = versions.kept_lines(spark, out)
    columns = ["version", "edge_no", "layer", "color", "weight"]
    if kept is None:
        return spark.createDataFrame([], "version date, edge_no long, layer string, color string, weight double")
    return kept.select(columns)


# ------------------------------------------------------------ past days


def relation_values_at_date(spark: SparkSession, root: str) -> DataFrame:
    """Every relation with the latest value of both ends known on the day it was observed."""
    return history.relation_values_at_date(T.relations(spark, root), T.read_table(spark, root, "relation_dates"), T.measurements(spark, root))


def summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Means per entity at the end of every day on which its daily files changed."""
    return history.summary_history(T.daily_files(spark, root), T.daily_rows(spark, root))


def roster_id_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For roster IDs without attributes, the attribute IDs that are the same but for their spelling."""
    return suggestions.roster_id_suggestions(T.roster(spark, root), T.attributes(spark, root))
