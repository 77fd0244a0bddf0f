"""The text operators applied to the ``documents`` and ``pages`` tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotables.llm.byte_pairs import decode_tokens, encode_text
from geotables.llm.exact_dedup import mark_copies
from geotables.llm.language import identify_language, learn_languages
from geotables.llm.lexical_search import rank_documents
from geotables.llm.line_dedup import drop_repeated_runs
from geotables.llm.near_duplicates import near_duplicate_groups
from geotables.llm.packing import pack_pieces, token_pieces
from geotables.llm.passage_dedup import drop_repeated_passages
from geotables.llm.secret_scan import find_secrets
from geotables.llm.token_counts import length_histogram
from geotables.llm.tokens import vocabulary_path
from geotables.llm.url_filter import judge_urls
from geotables.llm.vector_codes import compress_vectors
from geotables.operators.positions import attach_categories
from geotables.tables import read_table

BYTE_BPE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BPE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many credentials of each common kind, a digest of their places, and all places."""
    found = documents(spark, root).select("doc_id", find_secrets("text").alias("found"))
    common = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(common), 256).alias("base_sha256"), places(F.col("found")).alias("spans"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the document that keeps its text, and how many share it."""
    return mark_copies(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the smallest document reachable over links of 80% equal word shingles."""
    return near_duplicate_groups(documents(spark, root))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of encoded lengths with the totals for every context limit."""
    return length_histogram(documents(spark, root), vocabulary_path(BYTE_BPE))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: host, path, deciding rule and verdict of its URL."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", judge_urls("url", URL_RULES).alias("judged")).select("page_id", "judged.*")


def lines_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    return drop_repeated_runs(documents(spark, root).select("doc_id", "text"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 1024 tokens."""
    return pack_pieces(token_pieces(documents(spark, root), vocabulary_path(BYTE_BPE), 1024), 1024)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document, learned from the labels of three quarters of them."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(spark, "text", filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and digest of its token ids, and a digest of the bytes decoded from them."""
    vocabulary = vocabulary_path(MULTILINGUAL_BPE)
    encoded = documents(spark, root).select("doc_id", encode_text("text", vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_tokens("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per vector: its code in hex, its error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = codes.select(
        "kept.vec_id", "kept.label", "error",
        F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
    )
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return attach_categories(coded, by_label, "label", ["label_error"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(documents(spark, root), read_table(spark, root, "benchmark"))


def texts_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many bytes stood in earlier passages of 100 bytes, in how many runs, and a digest of the rest."""
    left = drop_repeated_passages(documents(spark, root).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
