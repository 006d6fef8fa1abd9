"""Near words and their usual forms against a comparison of all pairs."""

import random
import re
from collections import Counter

from martwright.llm.word_variants import Acceptor, near_words, one_edit_pairs, spelling_forms
from tests.llm.helpers import SCHEMA, documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def invented(rng, letters, n):
    return {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(n)}


def test_the_acceptor_is_minimal():
    endings = ["ing", "ings", "ed"]
    words = sorted(a + b for a in ("walk", "talk", "jump") for b in endings)
    assert len(Acceptor(words).states) < sum(map(len, words)) / 2
    assert len(Acceptor(endings).states) < len(Acceptor(words).states) < len(Acceptor(endings).states) + 12


def test_composition_accepts_exactly_the_pairs_one_edit_apart():
    rng = random.Random(5)
    for _ in range(30):
        words = sorted({"", *("".join(rng.choice("ab") for _ in range(rng.randrange(7))) for _ in range(25))})
        got = {frozenset(p) for p in one_edit_pairs(Acceptor(words))}
        assert got == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_near_words_match_all_pairs(spark):
    words = sorted(invented(random.Random(6), "abé", 300))
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)} and got


def test_forms_match_a_plain_count(spark):
    rng = random.Random(9)
    words = sorted(invented(rng, "abc", 60))
    texts = [" ".join(rng.choice(words[: 3 + i]) for _ in range(90)) for i in range(len(words) - 3)]
    texts += ["receive " * 125 + "recieve-RECIEVE " * 2 + "recive " * 25 + "reciv " * 9 + "recivee " * 5, None, "", "Écoles écoles " * 5, "x" * 5000 + " " + "y" * 20000]
    counts = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling_forms(documents(spark, texts)).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert form["recive"] == "receive" and root("recivee") == "receive" and form["Écoles"] is None
    assert spelling_forms(spark.createDataFrame([], SCHEMA)).count() == 0
