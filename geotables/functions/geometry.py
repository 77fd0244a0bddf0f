"""Geometry as plain column expressions.

Only two shapes are needed: points and straight two-vertex lines.  A geometry is
carried either as separate ordinate columns (``x``, ``y`` or ``x0``..``y1``) or as a
GeoJSON-shaped struct ``{type, coordinates}``.  Keeping them as native
expressions keeps the work inside whole-stage code generation instead of a
per-row Python geometry library.

Ordinate order is always (x = longitude, y = latitude).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere used by Web Mercator (EPSG:3857), in metres.
EARTH_RADIUS_M = 6378137.0

# Coordinate systems whose ordinates are degrees of longitude and latitude.
DEGREE_SRIDS = (4326, 6668)
WEB_MERCATOR_SRID = 3857


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_not_null(*cols: Column | str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return cond


def point_xy(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Point ordinates; both null unless both are present."""
    ok = all_not_null(x, y)
    return F.when(ok, _col(x)), F.when(ok, _col(y))


def point(x: Column | str, y: Column | str) -> Column:
    """GeoJSON Point struct, or null when either ordinate is null."""
    return F.when(
        all_not_null(x, y),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(_col(x).cast("double"), _col(y).cast("double")).alias("coordinates"),
        ),
    )


def line_xy(
    x0: Column | str, y0: Column | str, x1: Column | str, y1: Column | str
) -> tuple[Column, Column, Column, Column]:
    """Line end ordinates; all four null when any is null."""
    ok = all_not_null(x0, y0, x1, y1)
    return tuple(F.when(ok, _col(c)) for c in (x0, y0, x1, y1))


def line_coordinates(
    x0: Column | str, y0: Column | str, x1: Column | str, y1: Column | str
) -> Column:
    """``[[x0, y0], [x1, y1]]``, or null when any ordinate is null.  Zero-length lines are kept."""
    return F.when(
        all_not_null(x0, y0, x1, y1),
        F.array(F.array(_col(x0), _col(y0)), F.array(_col(x1), _col(y1))),
    )


def line(x0: Column | str, y0: Column | str, x1: Column | str, y1: Column | str) -> Column:
    """GeoJSON LineString struct, or null when any ordinate is null."""
    return F.when(
        all_not_null(x0, y0, x1, y1),
        F.struct(
            F.lit("LineString").alias("type"),
            line_coordinates(x0, y0, x1, y1).alias("coordinates"),
        ),
    )


def with_srid(x: Column | str, y: Column | str, srid: int) -> tuple[Column, Column, Column]:
    """Label a point with a coordinate system without moving it.

    Returns (x, y, srid); all three null when either ordinate is null.
    """
    ok = all_not_null(x, y)
    return F.when(ok, _col(x)), F.when(ok, _col(y)), F.when(ok, F.lit(srid).cast("int"))


def web_mercator_xy(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """Project degrees to Web Mercator metres.

    Undefined at and beyond the poles, so latitudes outside the open interval
    (-90, 90) and null inputs give null.
    """
    lon_c, lat_c = _col(lon), _col(lat)
    ok = lon_c.isNotNull() & lat_c.isNotNull() & (lat_c > -90.0) & (lat_c < 90.0)
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon_c)
    y = F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4.0) + F.radians(lat_c) / 2.0))
    return F.when(ok, x), F.when(ok, y)


def to_web_mercator_xy(
    x: Column | str, y: Column | str, srid: int
) -> tuple[Column, Column]:
    """Reproject ordinates labelled ``srid`` to Web Mercator; identity for 3857."""
    if srid == WEB_MERCATOR_SRID:
        return _col(x), _col(y)
    if srid in DEGREE_SRIDS:
        return web_mercator_xy(x, y)
    raise ValueError(f"unsupported coordinate system EPSG:{srid}")


def line_centroid(
    x0: Column | str, y0: Column | str, x1: Column | str, y1: Column | str
) -> tuple[Column, Column]:
    """Midpoint of a two-vertex line; null for a null line."""
    ok = all_not_null(x0, y0, x1, y1)
    cx = (_col(x0) + _col(x1)) / 2.0
    cy = (_col(y0) + _col(y1)) / 2.0
    return F.when(ok, cx), F.when(ok, cy)


def line_bbox(
    x0: Column | str, y0: Column | str, x1: Column | str, y1: Column | str
) -> tuple[Column, Column, Column, Column]:
    """(min_x, min_y, max_x, max_y) of a two-vertex line; all null for a null line.

    ``least``/``greatest`` skip nulls, so the whole box is nulled explicitly when
    any ordinate is missing.
    """
    ok = all_not_null(x0, y0, x1, y1)
    return (
        F.when(ok, F.least(_col(x0), _col(x1))),
        F.when(ok, F.least(_col(y0), _col(y1))),
        F.when(ok, F.greatest(_col(x0), _col(x1))),
        F.when(ok, F.greatest(_col(y0), _col(y1))),
    )
