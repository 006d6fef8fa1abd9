"""Secrets in texts, with false positives removed by a random forest.

Long words that mix letters and digits are candidates.  Most are harmless:
checksums, identifiers, file names.  The forest learns from labelled findings
to tell them apart by the candidate's length and character transitions, how
much of it common words cover, whether it belongs to a path, and the words
next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import let, words

#: A candidate has this many characters at least, with a letter and a digit among them.  It starts where such
#: characters do, so that a long word is looked at once and not from each of its letters.
CANDIDATE = r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/=.-]*[0-9])(?=[0-9_+/=.-]*[A-Za-z])[A-Za-z0-9_+/=.-]{16,}"
#: The name in a candidate like ``token=value``.
NAME = r"^[A-Za-z_.-]+=(?=[^=])"
NEIGHBOURS = 4
#: Words that names, paths and placeholders are made of.
DICTIONARY = (
    "about access account admin asset assets backup build cache change client code common config content copy core data default demo "
    "dist docs document draft dummy error example file files final form front group header home html icon image images index info install "
    "item library license list local main master media menu model module name note number office order page part photo picture placeholder "
    "print product profile project public release report result sample screen script search section server service site source src static "
    "style system table template test text theme thumb time title type update upload user version video view widget www"
).split()
#: Neighbours that announce a secret, and those that announce a harmless value.
SECRET_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private|credential|bearer|auth"
HARMLESS_WORDS = r"(?i)sha\d*|md5|checksum|digest|commit|revision|uuid|guid|etag|integrity|build|version|example|mail"

FINDING = ("candidate", "before", "after")


def _places(w: Column, i: Column) -> Column:
    """Every candidate of word ``i``; the text between it and the next ones of the same word counts as neighbouring."""
    joined = lambda *parts: F.concat_ws(" ", *[F.when(p != "", p) for p in parts])
    earlier = F.when(i > 0, F.array_join(F.slice(w, F.greatest(i - NEIGHBOURS, F.lit(0)) + 1, F.least(i, F.lit(NEIGHBOURS))), " "))
    later = F.array_join(F.slice(w, i + 2, F.lit(NEIGHBOURS)), " ")

    def place(found: Column, rest: Column, c: Column, j: Column) -> Column:
        name = F.regexp_extract(c, NAME, 0)
        before = joined(F.when(j == 0, earlier), F.concat(F.get(rest, j), name))
        return F.struct(i.alias("word"), c.alias("candidate"), before.alias("before"), joined(F.get(rest, j + 1), F.when(j == F.size(found) - 1, later)).alias("after"))

    parts = F.struct(F.regexp_extract_all(F.get(w, i), F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(F.get(w, i), CANDIDATE, -1).alias("rest"))
    return let(parts, lambda p: F.transform(p["found"], lambda c, j: place(p["found"], p["rest"], c, j)))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` (its place), ``candidate`` and the text ``before`` and ``after`` it; null texts have none."""
    places = lambda w: F.flatten(F.transform(F.filter(F.transform(w, lambda x, i: F.when((F.length(x) >= 16) & x.rlike(CANDIDATE), i)), lambda i: i.isNotNull()), lambda i: _places(w, i)))
    return docs.select("doc_id", F.inline(let(words(F.col("text")), places)))


def features(candidate: Column, before: Column, after: Column) -> Column:
    """What the forest sees of a finding; nulls count as empty."""
    c, before, after = (F.coalesce(x, F.lit("")) for x in (candidate, before, after))
    n = F.greatest(F.length(c), F.lit(1))
    count = lambda pattern: F.regexp_count(c, F.lit(pattern))
    changes = count(r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])") + count(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")
    uncovered = F.length(F.regexp_replace(F.lower(c), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    says = lambda text, pattern: text.rlike(pattern).cast("double")
    return F.array(
        n.cast("double"),
        changes / n,
        count("[0-9]") / n,
        count("[A-Z]") / n,
        1 - uncovered / n,
        count(r"[/.]") / n,
        says(F.concat(c, F.lit(" "), F.substring(after, 1, 8)), r"\.[a-z]{2,4}\b|^/|://"),
        says(before, SECRET_WORDS),
        says(before, HARMLESS_WORDS),
        says(after, HARMLESS_WORDS),
        says(before, r"[=:]\s*[\"']?$"),
    )


def fit_forest(findings: DataFrame, trees: int = 40, depth: int = 6, seed: int = 7) -> RandomForestClassificationModel | None:
    """Learn from findings with ``candidate``, ``before``, ``after`` and ``secret`` (0 or 1); without any there is no forest."""
    rows = findings.where("secret in (0, 1)").select(F.col("secret").cast("double").alias("secret"), array_to_vector(features(*map(F.col, FINDING))).alias("features"))
    if rows.isEmpty():
        return None
    return RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def scan(docs: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Every candidate in ``docs`` with the forest's ``probability`` and verdict ``is_secret``.

    Repeated rows and candidates stay, and an empty table gives an empty result.
    Without a forest nothing is judged: probability and verdict are null.
    """
    if forest is None:
        return candidates(docs).select("doc_id", "word", *FINDING, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret"))
    found = candidates(docs).withColumn("features", array_to_vector(features(*map(F.col, FINDING))))
    scored = forest.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "word", *FINDING, "probability", (F.col("probability") >= 0.5).alias("is_secret"))
