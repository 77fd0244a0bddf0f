"""Text operators against brute force, reference libraries and exact round trips.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotables.llm import exact_dedup, near_duplicates, packing, secret_scan, url_filter
from geotables.llm.byte_pairs import decode_tokens, encode_text, load_byte_pairs
from geotables.llm.fingerprint import digest, fingerprint, likeness, likenesses
from geotables.llm.language import identify_language, learn_languages
from geotables.llm.line_dedup import drop_repeated_runs
from geotables.llm.shingles import shingle_sets
from geotables.llm.token_counts import length_histogram, length_quantile, tokens_within
from geotables.llm.tokens import SPLIT_PATTERN, load_ranks, vocabulary_path

DOCS = "doc_id long, text string, lang string, owner string, copies string, _text string"


def frame(spark, texts):
    """Documents numbered from 0, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "\n\n", "a", "é🙂 日本", "one two", "one two", "x" * 20_000, "a b " * 5_000]


def test_secrets_equal_plain_patterns(spark):
    rng = random.Random(1)
    bits = ["password", "API_KEY", "apikey", "token", "ſecret", "İ", ":", "=", '"', "'", " ", "AKIA", "AKIAABCDEFGHIJKLMN",
            "0123456789abcdef", "fedcba", "Zz9/+", "longenough1", "\n", "é"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(1500)]

    def plain(text):
        found = [("assign", *m.span()) for m in secret_scan.ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [("access", *m.span()) for m in secret_scan.ACCESS.finditer(text) if len(m[0]) >= 16]
        found += [("hex", *m.span()) for m in secret_scan.HEX.finditer(text) if len(m[0]) >= 32]
        return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))

    for text in texts:
        assert secret_scan.secret_spans(text) == plain(text)
    body = "Ab3" * 10
    good, bad = f"ghp_{body}{secret_scan.base62_crc(body)}", f"ghp_{body}000000"
    rows = frame(spark, [good, bad, None]).select(secret_scan.find_secrets("text").alias("s"), secret_scan.redact_secrets("text").alias("r")).collect()
    assert [len(r["s"]) for r in rows] == [1, 0, 0]
    assert [r["r"] for r in rows] == ["[secret]", bad, None]


def test_exact_dedup_equals_grouping_and_survives_spilling(spark, monkeypatch):
    rng = random.Random(2)
    texts = ODD + ["hot"] * 300 + [rng.choice("abc") * rng.randint(1, 30) for _ in range(400)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    got = exact_dedup.mark_copies(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    assert exact_dedup.mark_copies(frame(spark, [])).count() == 0

    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 500)
    own = docs = [(i, hash(t or "") % 97, (t or "").encode()) for i, t in enumerate(texts) if len(t or "") < 100]
    import pyarrow as pa

    names = ["doc_id", "content_hash", "text"]
    batch = pa.record_batch([pa.array(c) for c in zip(*docs)], names)
    parts = [b.select(["content_hash", "text", "owner", "copies"]) for b in exact_dedup._own_groups(iter([batch]))]
    rows = [r for b in exact_dedup._all_groups(iter(parts)) for r in b.to_pylist()]
    assert Counter(r["text_sha256"] for r in rows).most_common(1)[0][1] == 1
    assert sum(r["group_size"] for r in rows) == len(own)


def brute_components(texts, percent=80):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def near_texts(seed):
    rng, texts = random.Random(seed), list(ODD)
    for size in (6, 20, 70, 150):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(size)]
        for _ in range(25):  # a chain of small edits links texts whose ends differ
            words[rng.randrange(size)] = f"W{rng.randint(0, 10**6)}"
            texts.append(" ".join(words))
    shared = " ".join(f"s{i}" for i in range(12))
    texts += [shared + " " + " ".join(f"u{i}_{k}" for k in range(rng.randint(1, 8))) for i in range(40)]
    return texts


@pytest.mark.parametrize("block", [2000, 6])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = near_texts(3)
    got = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(texts)


def test_near_duplicate_bounds_hold_for_every_size():
    size = np.arange(100_000)
    for percent in (70, 80, 95):
        out, least = near_duplicates.left_out(size, percent), near_duplicates.least_shared(size, percent)
        assert (np.diff(out) >= 0).all() and (np.diff(least) >= 0).all()
        assert (-(-percent * size // 100) - out >= least).all()


def test_shingle_sets_do_not_depend_on_their_neighbours():
    texts = near_texts(4)
    together = list(shingle_sets(texts))
    assert all(np.array_equal(a, next(iter(shingle_sets([t])))) for a, t in zip(together, texts))


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choices(["a", "b b", "c", "d d d", "e", "  ", f"f {i}"], k=rng.randint(0, 14))) for i in range(40)] + [None]
    for least in (3, 6):
        seen, want = set(), {}
        for i, text in enumerate(texts):
            lines = (text or "").split("\n")
            full = [k for k, line in enumerate(lines) if line.strip()]
            gone = set()
            for a in range(len(full)):
                runs = {b: tuple(lines[k] for k in full[a:b]) for b in range(a + 1, len(full) + 1)}
                for b, run in runs.items():
                    if run in seen and sum(len(line.split()) for line in run) >= least:
                        gone.update(full[a:b])
                seen.update(runs.values())
            want[i] = text and "\n".join(line for k, line in enumerate(lines) if k not in gone)
        got = drop_repeated_runs(frame(spark, texts), min_words=least)
        assert got.columns == frame(spark, []).columns
        assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert drop_repeated_runs(frame(spark, [])).count() == 0


def test_byte_pairs_equal_the_library_and_round_trip(spark):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices("ab 1é日\n'st🙂,\t ", k=rng.randint(0, 60))) for _ in range(500)]
    ids = frame(spark, texts).select("text", encode_text("text", path).alias("ids"))
    for r in ids.select("*", decode_tokens("ids", path).alias("back")).collect():
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_a_piece_of_a_million_letters():
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    pairs = load_byte_pairs(path)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    text = "".join(random.Random(12).choices("abcdefghijklmnopqrstuvwxyzé", k=1_000_000))
    start = time.process_time()
    long, short = pairs.encode_all([text, text[:5000]])
    assert time.process_time() - start < 60
    assert pairs.decode(long.tolist()).decode() == text
    assert short.tolist() == library.encode_ordinary(text[:5000])


def test_packing_holds_every_piece_once(spark):
    path, folder = vocabulary_path("byte_bpe_50k.tiktoken"), os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(7)
    texts = ODD + [" ".join(rng.choices(["one", "Two,", "é", "\n"], k=rng.randint(0, 60))) for _ in range(200)]
    rows = packing.pack_pieces(packing.token_pieces(frame(spark, texts), path, 64), 64).collect()
    sizes, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        sizes[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        cuts = packing.cut_points(n, 64)
        assert sorted(sizes[i]) == [(k, a, b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [a for a, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack_pieces(packing.token_pieces(frame(spark, []), path)).count() == 0


def test_dominance_reduction_loses_no_sequence():
    def fewest(lengths, room):  # exhaustive
        if not lengths:
            return 0
        best, first = len(lengths), lengths[0]
        rest = lengths[1:]
        for mask in range(1 << len(rest)):
            if first + sum(n for i, n in enumerate(rest) if mask >> i & 1) <= room:
                best = min(best, 1 + fewest([n for i, n in enumerate(rest) if not mask >> i & 1], room))
        return best

    rng = random.Random(8)
    for _ in range(60):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 6))]
        counts = np.bincount(lengths, minlength=13).astype(np.int64)
        settled = sum(times for times, _ in packing.dominant(counts, 12))
        assert settled + fewest(np.repeat(np.arange(13), counts).tolist(), 12) == fewest(lengths, 12)


def test_token_histogram_totals(spark):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    texts = ODD + ["word " * k for k in range(30)]
    sizes = [len(library.encode_ordinary(t or "")) for t in texts]
    histogram = length_histogram(frame(spark, texts), path)
    for r in histogram.collect():
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_up_to"], r["docs_from"]) == (sizes.count(n), sum(s <= n for s in sizes), sum(s >= n for s in sizes))
        assert (r["tokens_from"], r["tokens_cut"]) == (sum(s for s in sizes if s >= n), sum(min(s, n) for s in sizes))
    assert tuple(tokens_within(histogram, 10).first()) == (sum(s > 10 for s in sizes), sum(min(s, 10) for s in sizes))
    assert length_quantile(histogram, 0.5).first()[0] == sorted(sizes)[-(-len(sizes) // 2) - 1]
    assert length_histogram(frame(spark, []), path).count() == 0


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "com", "/en/a")]
    rng = random.Random(9)
    hosts, paths = ["Example.com", "www.example.com", "a.b.com", "com", "notexample.com", "org", ""], ["", "/", "/en", "/en/", "/en/ab?q#f", "/en/a/b", "?x=/en/"]
    urls = [None, "no scheme", "://"] + [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(80)]
    for r in frame(spark, urls).select("text", url_filter.judge_urls("text", rules, "none").alias("j")).collect():
        host, path = url_filter.split_url(r["text"])
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r["j"]["rule"], r["j"]["verdict"]) == (max(fits)[1:] if fits else (None, "none"))


def test_fingerprints_rank_an_edit_before_another_text(spark):
    rng = random.Random(10)
    words = [a + b + c for a in "bcdfg" for b in ("an", "ele", "ion", "ut") for c in ("", "s", "ter", "ly")]
    texts = [" ".join(rng.choices(rng.sample(words, 30), k=400)) for _ in range(20)]  # each text has words of its own
    own = [digest(t) for t in texts]
    edited = [digest(t[: len(t) // 2] + texts[i - 1][: len(t) // 2]) for i, t in enumerate(texts)]
    assert (likenesses(own, edited) > likenesses(own, own[1:] + own[:1])).mean() >= 0.9
    pairs = frame(spark, ODD).select(likeness(fingerprint("text"), fingerprint("text")).alias("same"), likeness("lang", fingerprint("text")).alias("none"))
    assert {tuple(r) for r in pairs.collect()} == {(1.0, None)}


def test_language_of_held_out_texts(spark):
    rng = random.Random(11)
    kinds = {"xa": ["the", "and", "thing", "with"], "xb": ["der", "und", "nicht", "sich"], "xc": ["les", "des", "une", "pour"]}
    rows = [(" ".join(rng.choices(words, k=30)), name) for name, words in kinds.items() for _ in range(60)]
    rng.shuffle(rows)
    labelled = spark.createDataFrame(rows[:120], "text string, lang string")
    filters = learn_languages(labelled)
    held = spark.createDataFrame([*rows[120:], (None, "und"), ("12 34", "und"), ("½ ² Ⅷ", "und"), ("", "und")], "text string, lang string")
    found = held.select("lang", identify_language(spark, "text", filters).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang"] and 0 <= r["found"]["score"] <= 1 for r in found)
    empty = learn_languages(labelled.where(F.lit(False)))
    assert held.select(identify_language(spark, "text", empty)["lang"]).distinct().collect() == [("und",)]


def test_more_languages_than_a_word_has_bits(spark):
    rng = random.Random(13)
    rows = []
    for i in range(70):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)]  # made-up languages
        rows += [(" ".join(rng.choices(words, k=20)), f"x{i}") for _ in range(4)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    found = labelled.select("lang", identify_language(spark, "text", learn_languages(labelled))["lang"].alias("found"))
    assert found.where("lang = found").count() == len(rows)
