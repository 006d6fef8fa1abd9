"""Words that differ by one letter, found by composing finite-state machines.

The vocabulary becomes a minimised acceptor.  Composed with a machine that
makes one edit and with the acceptor again, it accepts exactly the pairs of
words that are one inserted, deleted or replaced letter apart.

One machine for a whole vocabulary would have to pass through every task.  An
edit leaves the first or the last half of the shorter word as it is, so words
are dealt by their halves instead: each half is the initial state from which
the machines of one small partition start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
#: A word is a variant of a near one that is this many times as frequent.
TIMES_AS_FREQUENT = 5
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 100_000

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Acceptor:
    """The smallest acyclic automaton of words that are added in code-point order."""

    def __init__(self, words: Iterable[str]):
        #: Of each state whether a word ends there, and its successor by letter.
        self.states: list[tuple[bool, dict[str, int]]] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth:
                ends, after = path.pop()
                state = known.setdefault((ends, tuple(after.items())), len(self.states))
                if state == len(self.states):
                    self.states.append((ends, after))
                if path:
                    path[-1][1][last[len(path) - 1]] = state
                else:
                    self.start = state

        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            close(shared + 1)
            path += [[False, {}] for _ in word[shared:]]
            for letter, (_, after) in zip(word[shared:], path[shared:]):
                after[letter] = -1  # keeps the letters in order; set when the successor closes
            path[-1][0] = True
            last = word
        close(0)


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words one edit apart, the shorter or smaller first.

    A state of the composition holds a state of either acceptor and whether the
    edit has been made.  The same pair can come up more than once.
    """
    states = acceptor.states
    # The letters read so far hang together as (before, letter, letter of the other word).
    todo: list[tuple[int, int, bool, tuple | None]] = [(acceptor.start, acceptor.start, False, None)]
    while todo:
        a, b, edited, read = todo.pop()
        (a_ends, a_after), (b_ends, b_after) = states[a], states[b]
        if edited:
            if a_ends and b_ends:
                yield _spelled(read)
            less, more = (a_after, b_after) if len(a_after) <= len(b_after) else (b_after, a_after)
            for letter in less:
                if letter in more:
                    todo.append((a_after[letter], b_after[letter], True, (read, letter, letter)))
            continue
        for letter, after in a_after.items():
            todo.append((after, after, False, (read, letter, letter)))
            if a_ends or not a_after.keys().isdisjoint(states[after][1]):
                todo.append((a, after, True, (read, "", letter)))
            if len(a_after) > 1:
                todo += [(after, other, True, (read, letter, more)) for more, other in a_after.items() if more > letter]


def _spelled(read: tuple | None) -> tuple[str, str]:
    one, other = [], []
    while read:
        read, a, b = read
        one.append(a)
        other.append(b)
    return "".join(reversed(one)), "".join(reversed(other))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for every run of Latin letters.

    Only A to Z are lower-cased.  Tasks add up what they read before the
    shuffle, so a frequent word costs one row for each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            lowered: Counter[str] = Counter()
            for word, n in counts.items():
                lowered[word.translate(_LOWER)] += n
            counts.clear()
            return pa.record_batch({"word": pa.array(lowered.keys(), pa.string()), "n": pa.array(lowered.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                counts.update(LETTERS.findall(text.as_py() or ""))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(word: Column) -> Column:
    """The partitions of a word as the shorter and as the longer of a pair: whether it is read backwards, the length of the shorter, the half and the rest."""
    found = []
    for shorter in (F.length(word), F.length(word) - 1):
        half = F.floor(shorter / 2).cast("int")
        for backwards, w, kept in ((False, word, half), (True, F.reverse(word), shorter - half)):
            found.append(F.struct(F.lit(backwards).alias("backwards"), shorter.alias("shorter"), F.substring(w, F.lit(1), kept).alias("half"), F.substring(w, kept + 1, F.length(w)).alias("rest")))
    return F.explode(F.array(*found))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair ``a``, ``b`` of different words that are one edit apart, in both orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def batch_of(found: list[tuple[str, str]]) -> pa.RecordBatch:
            return pa.record_batch({name: pa.array([pair[i] for pair in found], pa.string()) for i, name in enumerate("ab")})

        def pairs(key: tuple, rests: list[str]) -> set[tuple[str, str]]:
            backwards, shorter, half = key
            whole = lambda rest: (half + rest)[::-1] if backwards else half + rest
            return {(whole(a), whole(b)) for a, b in one_edit_pairs(Acceptor(rests)) if len(half) + len(a) == shorter}

        found: list[tuple[str, str]] = []
        key, rests = None, []
        for *now, rest in rows():
            if now != key:
                found += pairs(key, rests) if len(rests) > 1 else ()
                key, rests = now, []
                if len(found) > COUNTED_WORDS:
                    yield batch_of(found)
                    found = []
            rests.append(rest)
        found += pairs(key, rests) if len(rests) > 1 else ()
        yield batch_of(found)

    key = ["backwards", "shorter", "half"]
    dealt = words.select(_halves(F.col("word")).alias("of")).select("of.*")
    found = dealt.repartition(*key).sortWithinPartitions(*key, "rest").mapInArrow(run, "a string, b string").distinct()
    return found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("of")).select("of.*")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The usual form of every word that occurs often enough.

    A word's ``form`` is its most frequent near word (ties: the first in
    code-point order), if that is five times as frequent, else null; ``root`` is
    where following the forms ends.  Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``.  Null and empty texts have no words, repeated rows
    count each time, further columns are not read, and an empty table gives no
    rows.
    """
    frequent = (F.col("n") >= LEAST_OCCURRENCES) & (F.length("word") >= LEAST_LETTERS)
    words = saved(count_words(docs).where(frequent))
    near = near_words(words).join(words.withColumnRenamed("word", "b"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "b")).alias("best"))
    usual = -F.col("best.n") >= TIMES_AS_FREQUENT * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.b")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    found = saved(found.withColumn("root", F.coalesce("form", "word")))
    # Each step follows twice as many forms as the one before; every form is five times as frequent, so chains are short.
    steps = saved(found.where("form is not null").select("word", "root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            break
        steps = longer.drop("moved")
    return found.drop("root").join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
