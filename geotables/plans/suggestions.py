"""Suggest the entity meant by a roster ID that matches none as typed."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.operators.relational import enrich


def plain_id(text: str | None) -> str | None:
    """The ID in ordinary characters, without outer white space and leading zeros; None if nothing is left."""
    plain = unicodedata.normalize("NFKC", text or "").strip()
    return plain.lstrip("0") or plain[:1] or None


def _plain_ids(ids: pa.Array) -> pa.Array:
    return pa.array(map(plain_id, ids.to_pylist()), pa.string())


def roster_id_suggestions(roster: DataFrame, attributes: DataFrame) -> DataFrame:
    """Roster rows whose ID no attribute row has, once for each attribute ID with the same plain form.

    Rows without a suggestion appear once.  ``n_suggestions`` tells clear cases (1) from others.
    """
    plain = F.arrow_udf(_plain_ids, "string")("id").alias("plain")
    known = attributes.select("id").dropna().distinct()
    open_rows = roster.select("workbook", "sheet_row", "id").dropna(subset=["id"]).join(known, "id", "left_anti")
    spellings = known.select(plain, F.col("id").alias("suggested_id")).dropna()
    counts = spellings.groupBy("plain").agg(F.count(F.lit(1)).alias("n"))
    found = enrich(open_rows.select("*", plain), spellings.join(counts, "plain"), ["plain"])
    return found.select("workbook", "sheet_row", "id", "suggested_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_suggestions"))
