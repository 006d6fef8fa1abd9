"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words and word beginnings is learned from labelled documents.
The trees see how often and how densely a text uses it, how much of that
stands near a second person, and the rates of capitals, punctuation and
disguised words.  Isotonic regression turns the trees' margin into a
probability.  Lexicon, trees and calibration each learn from documents of
their own, so none trusts what another has memorised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import let, saved, words

#: Labelled documents that the model is fitted to at most, chosen by a hash of their ids.
SAMPLE = 12_000
#: Entries of the lexicon at most, toxic documents that must have one, and how much likelier toxic documents must be to have it.
ENTRIES, LEAST_DOCUMENTS, LEAST_ODDS = 1_000, 5, 12.0
#: Lengths of the word beginnings that the lexicon may hold beside whole words.
BEGINNINGS = (4, 5, 6)
#: Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta vous votre tú ti usted ustedes vosotros tus su".split()
NEAR_WORDS = 5


def _plain(text: Column) -> Column:
    """The words of a text in lower case, without punctuation around them."""
    return F.transform(words(text), lambda w: F.regexp_replace(F.lower(w), r"^[^\p{L}\p{N}]+|(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++$", ""))


def _terms(word: Column) -> list[Column]:
    """What the lexicon may know a word by; beginnings end with a hyphen."""
    return [word, *[F.when(F.char_length(word) > n, F.concat(F.substring(word, 1, n), F.lit("-"))) for n in BEGINNINGS]]


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """The terms that set toxic documents apart; ``labelled`` has ``text`` and ``toxic``."""
    terms = F.array_distinct(F.flatten(F.transform(_plain(F.col("text")), lambda w: F.array(*_terms(w)))))
    toxic, clean = labelled.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    found = labelled.select("toxic", F.explode(terms).alias("term")).where("length(term) > 2").groupBy("term")
    counts = found.agg(F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"), F.count(F.when(F.col("toxic") == 0, 1)).alias("clean"))
    odds = (F.col("toxic") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("clean") + 0.5)
    chosen = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS)).orderBy(F.desc(F.col("toxic") * F.ln(odds)), "term").limit(ENTRIES)
    return [r["term"] for r in chosen.collect()]


def features(text: Column, lexicon: list[str]) -> Column:
    """The dense features of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    known = set(lexicon) or {"\0"}

    def hit(word: Column) -> Column:
        whole, *beginnings = _terms(word)
        found = whole.isin(sorted(known))
        for n, term in zip(BEGINNINGS, beginnings):
            if any(len(x) == n + 1 and x[-1] == "-" for x in known):
                found |= F.coalesce(term.isin(sorted(x for x in known if len(x) == n + 1 and x[-1] == "-")), F.lit(False))
        return found

    def of_words(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        places = F.filter(F.transform(w, lambda x, i: F.when(hit(x), i)), lambda i: i.isNotNull())
        near = lambda i: F.exists(F.slice(w, F.greatest(i - NEAR_WORDS, F.lit(0)) + 1, F.lit(2 * NEAR_WORDS + 1)), lambda x: x.isin(SECOND_PERSON))
        disguised = F.size(F.filter(w, lambda x: x.rlike(r"\p{L}[0-9@$*!]+\p{L}")))
        return let(places, lambda p: F.array(F.size(p), F.size(p) / n, F.size(F.filter(p, near)) / n, disguised / n, F.ln(n)))

    length = F.greatest(F.char_length(text), F.lit(1))
    rates = F.array(F.regexp_count(text, F.lit("[A-Z]")) / length, F.regexp_count(text, F.lit("[!?]")) / length)
    return F.concat(let(_plain(text), of_words), rates)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, its trees and their calibration; without trees every text gets ``prior``."""

    lexicon: list[str]
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def margins(self, featured: DataFrame) -> DataFrame:
        """Add the trees' ``margin`` to rows with a ``features`` array."""
        vectors = featured.withColumn("features", array_to_vector("features"))
        return self.trees.transform(vectors).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` of every document; null and empty texts are scored by their features too."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.prior).alias("score"))
        found = self.margins(docs.select("doc_id", features(F.col("text"), self.lexicon).alias("features")))
        return self.calibration.transform(found).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE, seed: int = 7) -> ToxicityModel:
    """Learn from documents with ``doc_id``, ``text`` and ``toxic`` (0 or 1; others are left out).

    At most ``sample`` rows are used.  Without both labels in every part the
    model is the share of toxic documents, 0 for an empty table.
    """
    rows = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic", F.xxhash64(F.lit(seed), "doc_id").alias("turn")).orderBy("turn", "doc_id").limit(sample)
    part = F.pmod(F.col("turn"), F.lit(5))
    rows = saved(rows.select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"), F.when(part < 2, 0).when(part < 4, 1).otherwise(2).alias("part")))
    labels = rows.groupBy("part").agg(F.avg("toxic").alias("share"), F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    prior = sum(r[2] for r in labels) / max(1, sum(r[3] for r in labels))
    if len(labels) < 3 or any(r[1] in (0.0, 1.0) for r in labels):
        return ToxicityModel([], float(prior))
    lexicon = learn_lexicon(rows.where("part = 0"))
    featured = saved(rows.where("part > 0").select("part", "toxic", features(F.col("text"), lexicon).alias("features")))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=seed).fit(featured.where("part = 1").select("toxic", array_to_vector("features").alias("features")))
    model = ToxicityModel(lexicon, float(prior), trees)
    margins = model.margins(featured.where("part = 2"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, float(prior), trees, calibration)
