"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes to keep or to reject the
document, or abstains.  Expectation-maximisation over the counts of equal vote
patterns estimates how often each rule is right about good and about bad
documents, without labels.  A document is kept if its posterior probability of
being good is at least one half, so no single rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import let, words

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it as was with be by on this from or an are "
    "der die das und ist nicht von mit den des auf ein eine zu im "
    "le la les des et est que dans pour une un sur avec par pas qui "
    "el los las que del una por con para como se su al y"
).split()

ROUNDS = 25
N_RULES = 7


def _repeated_words(w: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are compared by 64-bit hashes.  Only where two are equal are the
    hashes sorted along with their places.
    """
    windows = F.when(F.size(w) > 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    places = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    twice = lambda s: F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]))
    covered = lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x)
    found = lambda h: let(places(h), lambda s: let(F.sort_array(F.transform(twice(s), lambda x: x["i"])), covered))
    return F.coalesce(let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), found(h))), F.lit(0))


def measures(text: Column) -> Column:
    """What the rules look at, as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.char_length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(FUNCTION_WORDS))).alias("n_function_words"),
    )
    return F.struct(
        let(words(text), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\b[A-Z]{2,}\b")).alias("n_capitals"),
        F.regexp_count(text, F.lit(r"(?m)[.!?][\x22')]*$")).alias("n_ends"),
        F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,;:!?]?(?!\S)")).alias("n_plain_words"),
    )


def _vote(value: Column, keep: Column, reject: Column) -> Column:
    return F.when(value.isNull(), None).when(keep, 1).when(reject, 0)


def votes(m: Column) -> Column:
    """What each rule says about measures ``m``: 1 to keep, 0 to reject, null to abstain."""
    n, lines = F.nullif(m["words"]["n_words"], F.lit(0)), F.nullif(m["lines"]["n_lines"], F.lit(0))
    low = lambda value, good, bad: _vote(value, value <= good, value > bad)
    high = lambda value, good, bad: _vote(value, value >= good, value < bad)
    return F.array(
        low(m["n_symbols"] / n, 0.05, 0.2),
        low(m["lines"]["n_dup_lines"] / lines, 0.1, 0.3),
        low(m["words"]["n_repeat_words"] / n, 0.1, 0.25),
        low(m["n_capitals"] / n, 0.05, 0.3),
        high(m["n_plain_words"] / n, 0.9, 0.7),
        high(m["words"]["n_function_words"] / n, 0.12, 0.08),
        high(m["n_ends"] / lines, 0.7, 0.3),
    )


def base_failed(m: Column) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (m["words"]["n_words"] < 50) | (100 * m["words"]["n_repeat_words"] > 50 * m["words"]["n_words"])


def posterior(said: Column, model: Column) -> Column:
    """The probability that a document is good, given the array of the rules' votes."""
    rule = lambda r: (said[r], model[2 * r + 1], model[2 * r + 2])
    heard = lambda vote, keeps, rejects: F.when(vote == 1, F.ln(keeps / (1 - rejects))).when(vote == 0, F.ln((1 - keeps) / rejects)).otherwise(0.0)
    odds = F.aggregate(F.sequence(F.lit(0), F.size(said) - 1), F.ln(model[0] / (1 - model[0])), lambda odds, r: odds + heard(*rule(r)))
    return 1 / (1 + F.exp(-odds))


def fit_rules(voted: DataFrame) -> list[float]:
    """The share of good documents, then how often each rule is right about good and about bad ones.

    ``voted`` has an array ``said`` with one vote for each rule, null where none is asked.  There are at
    most three to the power of the rules different patterns, so their counts
    fit in one row, on which all rounds run as array functions.  Every rate
    starts from, and is drawn towards, 0.8 by ten imagined documents, which
    also serves an empty table.
    """
    counts = voted.groupBy("said").agg(F.count("*").cast("double").alias("n"))
    total = lambda patterns, value: F.aggregate(patterns, F.lit(0.0), lambda sum_, x: sum_ + value(x))
    rate = lambda patterns, right, all_: F.greatest(F.lit(0.001), F.least(F.lit(0.999), (total(patterns, right) + 8) / (total(patterns, all_) + 10)))

    def round_(model: Column) -> Column:
        weighed = F.transform("patterns", lambda x: F.struct(x["said"].alias("said"), (x["n"] * posterior(x["said"], model)).alias("good"), x["n"].alias("n")))

        def again(patterns: Column) -> Column:
            rules = []
            for r in range(N_RULES):
                heard = lambda x, weight, vote, r=r: F.when(x["said"][r] == vote if vote is not None else x["said"][r].isNotNull(), weight).otherwise(0.0)
                rules.append(rate(patterns, lambda x: heard(x, x["good"], 1), lambda x: heard(x, x["good"], None)))
                rules.append(rate(patterns, lambda x: heard(x, x["n"] - x["good"], 0), lambda x: heard(x, x["n"] - x["good"], None)))
            return F.array(rate(patterns, lambda x: x["good"], lambda x: x["n"]), *rules)

        return F.transform(F.array(weighed), again)[0]

    start = F.array(*[F.lit(0.8)] * (1 + 2 * N_RULES))
    fitted = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda model, _: round_(model))
    return counts.agg(F.sort_array(F.collect_list(F.when(F.col("said").isNotNull(), F.struct("said", "n")))).alias("patterns")).select(fitted).first()[0]


def fit_measures(measured: DataFrame) -> list[float]:
    """Fit the rules to the column ``measures``; they learn from documents that pass the base check alone."""
    m = F.col("measures")
    return fit_rules(measured.select(F.when(~base_failed(m), votes(m)).alias("said")))


def quality_of(m: Column, model: list[float]) -> Column:
    """The probability that a document with measures ``m`` is good."""
    return let(votes(m), lambda said: posterior(said, F.lit(model)))


def is_kept(m: Column, model: list[float]) -> Column:
    """Whether a document passes the base check and is rather good than bad."""
    return ~base_failed(m) & (quality_of(m, model) >= 0.5)


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject.

    Null and empty texts go, repeated rows are judged alike, and an empty table
    stays empty.  The texts are measured twice, which is cheaper than to store
    or shuffle them.
    """
    model = fit_measures(docs.select(measures(F.col("text")).alias("measures")))
    return docs.where(let(measures(F.col("text")), lambda m: is_kept(m, model)))
