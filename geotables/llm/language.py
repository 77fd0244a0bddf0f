"""Language identification with Bloom filters that answer for all languages at once.

Learning counts the character trigrams of labelled texts per language and keeps, for
each language, those that are frequent in it and not far more frequent elsewhere.  The
filter is bit-sliced: a slot holds one bit per language, in as many words of 64 bits as
there are languages for, so the slots of a trigram's hashes, combined with AND, give the
set of languages that have it.

A text's bits are counted per language and corrected for the share of bits that the
filter sets by chance.  The language with the largest count wins; its score is the
corrected share of the text's trigrams that it has.  Ties and texts without a known
trigram go to the language with more training text.

Texts that are null or have no letter are ``und`` with score 0.  If no labelled text is
given, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotables.session import reliable_checkpoint

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
SLOT_BITS = 20
CHARS_AT_ONCE = 1 << 20  # of text whose trigrams a task holds at once, unless one text is longer
HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
#: A kept trigram makes up this share of its language's trigrams at least, so a language keeps 100,000 at most.
LEAST_SHARE = 1e-5
#: ... and this part of its share in the language where it is most frequent.
LEAST_OF_BEST = 0.1


def trigrams(text: str) -> np.ndarray:
    """Packed code points of all trigrams of the text in lower case, with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    return codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)


def _added(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of distinct trigrams from two such counts."""
    grams, place = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([one[1], other[1]])).astype(np.int64)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [grams * h >> np.uint64(64 - SLOT_BITS) for h in HASHES]


@dataclass
class LanguageFilters:
    """Languages, by falling amount of training text, and the slots of the bit-sliced filter, a row for 64 languages."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        self.chance = self._counts(self.slots) / self.slots.shape[1]
        self.chance **= len(HASHES)

    def _counts(self, masks: np.ndarray) -> np.ndarray:
        """In how many masks each language's bit is set."""
        return np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its score from 0 to 1."""
        if not self.languages or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        first, second, third = _slots(trigrams(text))
        masks = self.slots[:, first] & self.slots[:, second] & self.slots[:, third]
        share = np.clip((self._counts(masks) / len(first) - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 20_000) -> LanguageFilters:
    """Build the filters from a random sample of about ``sample`` labelled texts of each language.

    Trigrams are counted in the tasks; the driver gets those that pass the least share,
    which bounds their number for each language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((1, 1 << SLOT_BITS), np.uint64))
    sampled = rows.sampleBy("lang", {name: min(1.0, sample / n) for name, n in sizes.items()}, seed=7)

    def count(batches):
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                turn = texts.str.len().cumsum() // CHARS_AT_ONCE
                for _, some in texts.groupby(turn):
                    found = np.unique(np.concatenate([trigrams(t) for t in some]), return_counts=True)
                    totals[name] = _added(totals[name], found) if name in totals else found
        for name, (grams, n) in totals.items():
            yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": n})

    counted = sampled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = reliable_checkpoint(counted)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counted.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    best = shares.groupBy("gram").agg(F.max("share").alias("best"))
    kept = (
        shares.where(F.col("share") >= LEAST_SHARE)
        .join(best, "gram")
        .where(F.col("share") >= LEAST_OF_BEST * F.col("best"))
        .select("lang", "gram")
        .toPandas()
    )
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    for i, name in enumerate(languages):
        for own in _slots(kept["gram"][kept["lang"] == name].to_numpy(np.uint64)):
            slots[i // 64, own] |= np.uint64(1 << i % 64)
    return LanguageFilters(languages, slots)


def identify_language(spark: SparkSession, text: str | Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    The filters (8 MB for 64 languages, whatever the data) reach each executor once, as a broadcast.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return identified(text)
