"""Collocations against plain counting of every phrase, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string, words int, n string, phrase string"
CAPITALS = {code: code + 32 for code in range(65, 91)}


def _searched(rows, least, top, covered):
    """Count all phrases in one place and apply the definitions one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(CAPITALS)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    found = []
    for lang, times in counts.items():
        frequent = {phrase: a for phrase, a in times.items() if a >= least and len(phrase) > 1}
        inner = {
            phrase[start:end]
            for phrase, a in frequent.items()
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + 1)
            if end - start < len(phrase) and 100 * a >= covered * times[phrase[start:end]]
        }
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                cuts = [(1000 * a * totals[lang] // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    stock = "of the New york CITY ice cream größe Ünï x\x1cy a.b c,d the,the 東京 \U0001f600".split(" ")
    texts = [
        ("".join(rng.choice(stock) + rng.choice("  \t\n,.  ") for _ in range(rng.randint(1, 80))), rng.choice(["xa", "xb", None, "und"]))
        for _ in range(300)
    ]
    return [*texts, *texts[:30], (None, "xa"), ("", None), (" \t,.\n", "xb"), ("long", "xa"), ("new york city " * 100_000, "xc"), ("w" * 3_000_000, "xa")]


@pytest.mark.parametrize(("least", "top", "covered", "known"), [(20, 2000, 100, 1 << 18), (8, 15, 70, 1 << 18), (8, 2000, 100, 5)])
def test_phrases_match_plain_counting(spark, rows, least, top, covered, known):
    """With only five known words and phrases a length, nearly all go by hashes."""
    documents = spark.createDataFrame([(7, text, lang, 1, "x", "y") for text, lang in rows], SCHEMA).repartition(4)
    found = collocations.collocations(documents, least, top, covered, known)
    assert sorted(map(tuple, found.collect())) == _searched(rows, least, top, covered)


def test_full_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(5)
    first = np.concatenate([rng.integers(0, 40, 200_000), rng.integers(0, 200_000, 5_000), rng.integers(1 << 18, 1 << 60, 50)])
    second = rng.permutation(first)
    found = collocations._tiled_counts(first, second)
    assert Counter(zip(first.tolist(), second.tolist())) == {(a, b): n for a, b, n in zip(*(column.tolist() for column in found))}


def test_packed_numbers_stay_in_short_rows(spark):
    """Readers hold thousands of rows at once, so short texts must not end up in a few huge ones."""
    texts = spark.range(0, 3000, 1, 2).selectExpr("repeat('new york city ', 10) as text", "'xa' as lang")
    none = np.empty(0, np.int64)
    head = spark.sparkContext.broadcast(collocations.Head({"xa": {b"new": 0, b"york": 1, b"city": 2}}, none, none, True))
    sizes = [len(row["numbers"]) for row in collocations._word_numbers(texts, head).collect()]
    assert sum(sizes) == 8 * 3000 * 31
    assert max(sizes) <= 1 << 14


def test_language_collocations(spark, tmp_path):
    texts = [("ice cream is cold. " * 60, "xa"), ("cold is ice cream? " * 60, "xa"), ("rare words here", "xa")]
    spark.createDataFrame(texts, "text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(row) for row in queries.language_collocations(spark, str(tmp_path)).collect()] == [("xa", 1, "ice cream", 120, 120, 120, 483, 4025)]
    spark.createDataFrame([], "text string, lang string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.language_collocations(spark, f"{tmp_path}/none").isEmpty()
