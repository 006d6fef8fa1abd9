"""Operators on documents against plain computations, odd rows included."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm import decontamination, mixing, quality, secret_scan, sharding, simhash, suffix_dedup, token_output, toxicity
from tests.llm.helpers import SCHEMA, documents, odd_texts, prose


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_plain_count(spark):
    texts = [*odd_texts(), "a b c x a b c", "a a a a a", "# $5\n# $5\nok"]
    m = quality.measures(F.col("text"))
    got = documents(spark, texts).select("doc_id", m.alias("m")).select("doc_id", "m.words.*", "m.lines.n_dup_lines", "m.n_symbols").collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        w = text.encode().split()
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), len(b"".join(w).decode()), len(covered))
        assert (r["n_dup_lines"], r["n_symbols"]) == (len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text))


def test_quality_rules_keep_prose_and_reject_noise(spark, empty):
    noise = [" ".join(f"{w}$$$ ###" for w in prose(i, 120).split()) for i in range(100, 112)]
    texts = [*[prose(i, 120) for i in range(60)], *noise, None, ""]
    kept = quality.good_documents(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))
    assert kept.columns == empty.columns and quality.good_documents(empty).count() == 0


def test_simhash_components_match_brute_force(spark):
    base = [prose(i, 150) for i in range(25)]
    texts = [*base, *[t + " more" for t in base], *[t.replace("ba", "BA") for t in base[:5]], None, "", "x"]
    prints = []
    for t in texts:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(s, 42) for s in ([b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else []))]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            parent[i] = min(parent[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        parent = [parent[p] for p in parent]
    got = {r["doc_id"]: (r["print"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (p, parent[i]) for i, p in enumerate(prints)}


def test_crowded_fingerprints_stay_connected(spark):
    """Two hundred fingerprints in a chain of single-bit steps, split into pieces of fifty."""
    rng = np.random.default_rng(1)
    chain = [0]
    while len(chain) < 200:
        chain.append(chain[-1] ^ 1 << int(rng.integers(0, 20)))
    rows = spark.createDataFrame([(x,) for x in set(chain)], "print long")
    links = simhash.near_fingerprints(rows, piece=50)
    found = simhash.connected_components(links).collect()
    assert {r["component"] for r in found} == {0} and len(found) == len(set(chain))


def test_one_of_each_keeps_one_row_of_repeated_ids(spark, empty):
    texts = [prose(1, 90), prose(1, 90), prose(2, 90), prose(2, 90), None]
    kept = simhash.one_of_each(documents(spark, texts, [4, 4, 5, 6, None]))
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, 4), (False, 5), (True, None)]
    assert kept.columns == empty.columns and simhash.one_of_each(empty).count() == 0


def test_benchmark_items_are_found_exact_and_reordered(spark, empty):
    items = [prose(i, 40).replace("\n", " ") for i in range(3)]
    halves = items[1].split()
    moved = " ".join([*halves[20:], "between", *halves[:20]])
    texts = [prose(9, 200) + " " + items[0].upper(), prose(10, 50) + " " + moved, items[2][:60] + prose(11, 90), prose(12, 300), None, ""]
    bench = spark.createDataFrame([*enumerate(items), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), bench).collect()
    assert [(r["doc_id"], r["item_id"], r["tiles"]) for r in found] == [(0, 0, 1), (1, 1, 2)]
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(documents(spark, texts), bench).collect()) == [2, 3, 4, 5]
    assert decontamination.without_benchmark(documents(spark, texts), bench.limit(0)).count() == 6
    assert decontamination.contaminated(empty, bench).count() == 0


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_benchmark_joins_match_tiling_every_pair(spark, monkeypatch, broadcast):
    """Items that share a sentence, repeated documents and items, short items; every pair tiled for comparison."""
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast)
    monkeypatch.setattr(decontamination, "BROADCAST_PAIRS", broadcast)
    common = prose(500, 12)
    items = [*[common + " " + prose(i, 12 + 3 * i) for i in range(12)], "two words", "One!", "", prose(3, 21)]
    rng, texts = random.Random(4), [None, "", common, "it has two words, one"]
    for i in range(40):
        words = items[i % 12].split()
        cut = rng.randrange(len(words))
        changed = {rng.randrange(len(words)) for _ in range(i % 5)}
        moved = [("new" if j in changed else w) for j, w in enumerate(words)]
        texts.append(prose(100 + i, 30) + " " + " ".join(moved[cut:] + ["x"] + moved[:cut]))
    texts.append(texts[-1])
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (99, None)], "item_id long, text string")
    got = Counter(tuple(r) for r in decontamination.contaminated(documents(spark, texts), bench).collect())
    want = Counter()
    for d, text in enumerate(texts):
        ids: dict[str, int] = {}
        read = lambda t: np.array([ids.setdefault(w, len(ids) + 1) for w in decontamination._WORD.findall((t or "").lower())], dtype=np.uint64)
        for i, item in enumerate(items):
            words = read(item)
            marked = decontamination.tiles(words, read(text), min(5, len(words))) if len(words) else []
            coverage = sum(n for _, _, n in marked) / max(len(words), 1)
            if coverage >= 0.8:
                want[d, i, coverage, len(marked), min(t for _, t, _ in marked)] += 1
    assert got == want and len(want) > 20


def test_mix_reaches_targets_and_repeats(spark, empty):
    texts = [prose(i, 20 + i % 30) for i in range(300)] + [None]
    table = documents(spark, texts)
    drawn = [sorted((r["doc_id"], r["source"]) for r in mixing.mixed_documents(table, n_shards=4).collect()) for _ in range(2)]
    assert drawn[0] == drawn[1]
    size = {i: len((t or "").split()) for i, t in enumerate(texts)}
    totals, taken = defaultdict(int), defaultdict(int)
    for r in table.collect():
        totals[r["source"]] += size[r["doc_id"]]
    for i, source in drawn[0]:
        taken[source] += size[i]
    wanted = mixing.targets(totals)
    assert sum(wanted.values()) == pytest.approx(sum(totals.values()))
    assert all(abs(taken[s] - wanted[s]) <= 60 for s in totals) and max(Counter(drawn[0]).values()) <= 3
    assert mixing.mixed_documents(empty).count() == 0


def test_words_taken_are_those_of_the_written_mix(spark, empty):
    texts = [prose(i, 20 + i % 30) for i in range(100)] + [None, "twice over", "twice over"]
    table = documents(spark, texts, [*range(101), 7, 7])
    found = [tuple(r) for r in mixing.words_taken(table).collect()]
    mixed = Counter()
    for r in mixing.mixed_documents(table).collect():
        mixed[r["doc_id"]] += len((r["text"] or "").split())
    taken = Counter()
    for doc_id, size, _, _, words in found:
        taken[doc_id] += words
        assert words % max(size, 1) == 0 and words <= 3 * size
    assert len(found) == len(texts) and +taken == +mixed and mixing.words_taken(empty).count() == 0


def test_shards_of_blocks_are_looked_up(spark):
    starts = [0, 0, 3, 3, 7, 12]
    found = spark.range(15).select(mixing._count_up_to(F.array(*map(F.lit, starts)), F.col("id"), len(starts))).collect()
    assert [r[0] for r in found] == [sum(s <= i for s in starts) for i in range(15)]


def test_targets_stop_at_three_passes():
    assert mixing.targets({"a": 10, "b": 100, None: 100}) == pytest.approx({"a": 30, "b": 120, None: 60})


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, empty):
    texts = [prose(i % 150, 10 + i % 90) for i in range(400)] + [None, ""]
    placed = sharding.balanced_shards(documents(spark, texts), groups_per_bucket=50)
    sums = Counter()
    for r in placed.collect():
        sums[r["shard"]] += r["size"]
    assert max(sums.values()) - min(sums.values()) < 0.01 * sum(sums.values())
    assert sharding.balanced_shards(docs).count() == 11 and sharding.balanced_shards(empty).count() == 0


def test_written_shards_hold_every_document_once(spark, empty, scratch):
    texts = [prose(i % 150, 10 + i % 90) for i in range(400)] + [None, "", "twice", "twice"]
    ids = [*range(402), 9, 9]
    sharding.write_shards(documents(spark, texts, ids), f"{scratch}/shards")
    got = sharding.read_shards(spark, f"{scratch}/shards").collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(zip(ids, texts))
    of_text, slots = defaultdict(set), defaultdict(list)
    for r in got:
        of_text[r["text"] or ""].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in of_text.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(empty, f"{scratch}/none")
    assert sharding.read_shards(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_strings_match_brute_force(spark, empty, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    line = prose(50, 30)
    texts = [*odd_texts(), "for " * 200, *[prose(i, 40) + line + prose(i + 9, 40) for i in range(60, 70)], line[:150], line[3:103], line[3:102]]
    got = {r["doc_id"]: r for r in suffix_dedup.without_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                removed[at : at + 100] = b"\1" * 100
            seen.add(string)
        spans = bytes(removed).replace(b"\0", b" ").split()
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(removed), len(spans)), i
        assert bytes(got[i]["kept"]) == bytes(c for c, gone in zip(data, removed) if not gone)
    assert suffix_dedup.without_repeats(empty).count() == 0


def test_a_repeated_row_keeps_its_text(spark):
    got = suffix_dedup.without_repeats(documents(spark, [prose(1, 90)] * 2, [3, 3])).collect()
    assert [r["n_removed"] for r in got] == [0, 0]


def test_another_kind_of_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_output.TextEncoder(path)
    for text in ("The  Quick\nbrown fox, it's 42!", prose(4, 200), ""):
        assert encoder.encode(text) == np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_a_corpus_of_new_words_does_not_fill_the_memory():
    known = token_output.Remembered(str.encode, most=1000)
    for i in range(50_000):
        assert known[f"word{i}"] == f"word{i}".encode() and known["often"] == b"often"
    assert len(known) + len(known.older) < 2001 and "often" in known


def test_token_ids_are_read_back(spark, scratch, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts(), "tab\t \n\n x", "  two  spaces ", "end <|endoftext|> here", "no break space"]
    token_output.write_token_ids(documents(spark, texts), f"{scratch}/ids", path)
    start = 0
    for i, r in enumerate(token_output.read_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect()):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    token_output.write_token_ids(documents(spark, []), f"{scratch}/none", path)
    assert token_output.read_documents(spark, f"{scratch}/none").count() == 0


_TEXT_PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r", "\x1f", "\x85", "\u00a0", "word", "Bar", "é", "×", "ª", "²", "12", ".", ",", "...", "'s", "'", "$", "_x", "中", "😀", "\u0301", "ɏ", "<|endoftext|>", "\0"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(_TEXT_PARTS), max_size=12).map("".join))
def test_remembered_pieces_encode_like_the_library(text):
    for encoder in _encoders():
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache
def _encoders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_output.TextEncoder(path), token_output.TextEncoder(path, known_pieces=3)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(0, 90_000, 7)), [1, 2, 10**9]])
def test_elias_fano_returns_every_value(values):
    packed = token_output.EliasFano.encode(np.array(values, dtype=np.int64))
    assert packed.values().tolist() == values and [packed[i] for i in range(0, len(values), 50)] == values[::50]


def test_toxicity_is_learned(spark, empty):
    """Made-up insults mark the toxic texts."""
    texts = [prose(i, 60) + (" you wretched gnarfling" if i % 4 == 0 else "") for i in range(400)]
    table = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.fit_toxicity(table.where("doc_id < 300"))
    held_out = {r["doc_id"]: r["score"] for r in model.score(documents(spark, [*texts, None, ""])).collect() if r["doc_id"] >= 300}
    assert sum((s >= 0.5) == (i % 4 == 0 and i < 400) for i, s in held_out.items()) >= 0.95 * len(held_out)
    none = toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))
    assert none.score(documents(spark, ["x"])).first()["score"] == 0


def test_secrets_are_told_from_checksums(spark, empty):
    """The keys and their neighbouring words are made up."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    findings = [(key(i), *(("token =", "", 1) if i % 2 else ("sha1 checksum", "of the file", 0))) for i in range(60)]
    forest = secret_scan.fit_forest(spark.createDataFrame(findings, "candidate string, before string, after string, secret int"))
    texts = [f'the token = "{key(99)}" here', f"with checksum {key(98)} of the file", None, "", "no candidate"]
    assert [(r["doc_id"], r["is_secret"]) for r in secret_scan.scan(documents(spark, texts), forest).collect()] == [(0, True), (1, False)]
    assert secret_scan.scan(empty, forest).count() == 0


def test_without_findings_nothing_is_judged(spark, empty):
    none = spark.createDataFrame([], "candidate string, before string, after string, secret int")
    forest = secret_scan.fit_forest(none)
    assert forest is None and secret_scan.scan(empty, forest).count() == 0
    assert [r["is_secret"] for r in secret_scan.scan(documents(spark, ["see 0a1b2c3d4e5f60718293"]), forest).collect()] == [None]


def test_words_of_a_million_characters_are_read_once(spark):
    """Reading on from every character would take hours."""
    texts = ["x" * 1_000_000, "a" + "-" * 1_000_000 + "b", "x" * 500_000 + "7"]
    found = secret_scan.candidates(documents(spark, texts)).select(F.length("candidate")).collect()
    assert [r[0] for r in found] == [500_001]
    plain = documents(spark, texts).select(F.transform(toxicity._plain(F.col("text")), F.length).alias("n")).collect()
    assert [r["n"] for r in plain] == [[1_000_000], [1_000_002], [500_001]]


def test_every_candidate_of_a_word_is_seen_with_its_name(spark):
    """The keys are made up."""
    one, two = "0a1b2c3d4e5f60718293", "ffeeddccbbaa99887766"
    texts = [f'x {{"id":"{one}","token":"{two}"}} y', f'password="{one}"', f"https://a.b/?token={one}&c={two}"]
    found = [(r["doc_id"], r["candidate"], r["before"], r["after"]) for r in secret_scan.candidates(documents(spark, texts)).collect()]
    assert found == [
        (0, one, 'x {"id":"', '","token":"'), (0, two, '","token":"', '"} y'), (1, one, 'password="', '"'),
        (2, f"token={one}", "https://a.b/?token=", "&"), (2, f"c={two}", "&c=", ""),
    ]
