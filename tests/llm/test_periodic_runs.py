"""Runs of repeated words against a plain search over all periods."""

import random

import numpy as np
import pytest

from martwright.llm.periodic_runs import SquareCatcher, collapsed, repeated_stretches, run_digests, runs_of
from tests.llm.helpers import SCHEMA, documents, odd_texts


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in found.items())


def stuttering_words(rng):
    words = []
    while len(words) < rng.choice((10, 60, 200, 400)):
        q = rng.choice((1, 2, 3, 5, 7, 8, 9, 13, 15, 16, 17, 31, 33, 50))
        piece = [rng.randrange(rng.choice((2, 3, 50))) for _ in range(q)]
        words += (piece * rng.randrange(1, 8))[: rng.randrange(1, 8 * q)]
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(7)
    for _ in range(300):
        words = stuttering_words(rng)
        assert runs_of(words) == plain_runs(words)


def test_appending_in_pieces_finds_the_same_runs():
    rng = random.Random(8)
    for _ in range(60):
        words, catcher, i = stuttering_words(rng), SquareCatcher(), 0
        while i < len(words):
            n = rng.choice((1, 1, 3, 20))
            catcher.append(np.array(words[i : i + n]))
            i += n
            if rng.random() < 0.05:
                assert catcher.runs() == plain_runs(words[:i])
        assert catcher.runs() == plain_runs(words)


def test_a_million_equal_words_are_one_run():
    assert runs_of(["x"] * 1_000_000) == [(0, 1_000_000, 1)]


def test_shorter_runs_than_the_smallest_blocks_guarantee_are_refused():
    with pytest.raises(ValueError):
        SquareCatcher(least_words=10)


def test_documents_keep_the_first_period_of_each_run(spark):
    texts = [*odd_texts(), "so " + "tick tock " * 20 + "end", "a b c d " * 12]
    got = {r["doc_id"]: r for r in repeated_stretches(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == b" ".join(collapsed(words, runs)).decode()
    assert got[len(texts) - 2]["collapsed"] == "so tick tock end"
    digests = {r["doc_id"]: r for r in run_digests(repeated_stretches(documents(spark, texts))).collect()}
    tick = digests[len(texts) - 2]
    assert (tick["n_runs"], tick["start"], tick["length"], tick["period"], tick["exponent_milli"]) == (1, 1, 40, 2, 20000)
    assert digests[5]["n_runs"] == 0 and digests[5]["start"] is None and digests[5]["runs_sha256"] == digests[5]["collapsed_sha256"]


def test_an_empty_table_has_no_rows(spark):
    assert run_digests(repeated_stretches(spark.createDataFrame([], SCHEMA))).count() == 0
