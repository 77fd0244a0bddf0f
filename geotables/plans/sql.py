"""Shared fragments for the reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL (DuckDB dialect)
over the input tables registered as views under their own names; the tests run
it next to the Spark job and compare the rows.
"""

from __future__ import annotations

# Same literal shape as geotables.functions.numbers.NUMBER_BODY.
NUMBER_BODY_SQL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def num(col: str) -> str:
    """SQL expression: the cell as a double when it is a number, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}, ' '), '{NUMBER_BODY_SQL}') "
        f"THEN CAST(trim({col}, ' ') AS DOUBLE) END)"
    )


def is_num(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}, ' '), '{NUMBER_BODY_SQL}'), false)"


def bad_cell(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND NOT {is_num(col)})"


def slash_date(col: str) -> str:
    """SQL expression: ``yyyy/M/d`` text as a DATE when it names a real day, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({col}, '%Y/%m/%d') AS DATE) END)"
    )


# One attribute row per id: the smallest (lat, long) with nulls first.
ONE_ATTRIBUTE_ROW_SQL = """
SELECT id,
       first(lat ORDER BY lat NULLS FIRST, long NULLS FIRST) AS lat,
       first(long ORDER BY lat NULLS FIRST, long NULLS FIRST) AS long
FROM attributes GROUP BY id
"""

MEANS_SQL = f"""
SELECT id, avg({num('value1')}) AS value1, avg({num('value2')}) AS value2
FROM measurements GROUP BY id
"""

# Current daily files: the latest version per path; usable ones have the expected header.
CURRENT_FILES_SQL = """
SELECT * FROM daily_files f
WHERE NOT EXISTS (
  SELECT 1 FROM daily_files g
  WHERE g.path = f.path
    AND (g.modified_at > f.modified_at OR (g.modified_at = f.modified_at AND g.file_id > f.file_id)))
"""

USABLE_FILES_SQL = f"""
SELECT * FROM ({CURRENT_FILES_SQL}) c WHERE header = 'DATE,ID,VALUE1,VALUE2,LAT,LONG'
"""

ROSTER_IDS_SQL = "SELECT DISTINCT id FROM roster WHERE id IS NOT NULL"

# Category index of each relation type (null is one type) by its smallest edge_no.
CATEGORIES_SQL = """
SELECT type, min(edge_no) AS first_edge_no,
       CAST(row_number() OVER (ORDER BY min(edge_no)) - 1 AS INTEGER) AS category_index
FROM relations GROUP BY type
"""

PALETTE_SQL = (
    "['#1f77b4', '#ff7f0e', '#2ca02c', '#d62728', '#9467bd', "
    "'#8c564b', '#e377c2', '#7f7f7f', '#bcbd22', '#17becf']"
)


def palette(index_expr: str) -> str:
    return f"({PALETTE_SQL})[({index_expr}) % 10 + 1]"


def minmax_weight(col: str) -> str:
    lo = "(SELECT min(relation) FROM relations)"
    hi = "(SELECT max(relation) FROM relations)"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1.0 "
        f"ELSE (CAST({col} AS DOUBLE) - CAST({lo} AS DOUBLE)) / (CAST({hi} AS DOUBLE) - CAST({lo} AS DOUBLE)) * 10.0 + 1.0 END)"
    )
