"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontamination, exact_topk, mixing, quality, sharding, simhash, suffix_dedup, token_output, toxicity
from martwright.llm.common import read_table, saved
from martwright.session import scratch_path


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and how much of it they cover."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document and whether they keep it."""
    measured = saved(read_table(spark, folder, "documents").select("doc_id", quality.measures(F.col("text")).alias("measures")))
    model, m = quality.fit_measures(measured), F.col("measures")
    counts = [F.col(f"measures.{c}").cast("long").alias(c.rpartition(".")[2]) for c in ("words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words")]
    return measured.select("doc_id", *counts, quality.base_failed(m).alias("base_failed"), quality.is_kept(m, model).alias("kept"), quality.quality_of(m, model).alias("quality"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the written mix of all sources holds."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from eight written shards of nearly equal bytes."""
    path = scratch_path(spark, "shards")
    sharding.write_shards(read_table(spark, folder, "documents"), path)
    text = F.coalesce(F.col("text"), F.lit(""))
    size, crc = (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary"))
    return sharding.read_shards(spark, path).select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to a new folder of the shared checkpoint folder and read them back."""
    path = scratch_path(docs.sparkSession, "token-ids")
    token_output.write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_output.read_documents(docs.sparkSession, path)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the written corpus, read back from its files."""
    return encoded(read_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the first document of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    scores = model.score(docs.select("doc_id", "text"))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 100 bytes that occur earlier, and its digest."""
    found = suffix_dedup.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches, by integer inner product, of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", exact_topk.quantized(F.col("embedding")).alias("vector"))
    return exact_topk.best_matches(vectors, F.col("vec_id") % 20 == 0)
