"""Corpus jobs over a folder of Parquet tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.centroids import cluster_embeddings
from salesmart.llm.collocations import collocations
from salesmart.llm.decontamination import benchmark_overlap, items_digest
from salesmart.llm.embedding_duplicates import embedding_duplicates
from salesmart.llm.mixing import mix_to_targets, with_topic
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.quality_model import filter_by_perplexity
from salesmart.llm.quality_rules import apply_quality_rules
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.token_store import read_tokens, write_tokens
from salesmart.llm.toxicity import labelled_texts, learn_grammar, score_toxicity
from salesmart.llm.url_reputation import judge_urls, noisy_page
from salesmart.llm.warc import read_warc, write_warc
from salesmart.session import new_work_path

# Shares of all tokens that a training mix should have; sources and forms not named share the rest.
# Those sources divide it by the square roots of their tokens, so that no large one crowds out others.
MIX = {
    "source": {"src0": 0.05},
    "lang": {"en": 0.58, "de": 0.15, "fr": 0.15, "es": 0.12},
    "topic": {"prose": 0.9},
}
MIX_TEMPERED = {"source": 0.5}
# Share of all tokens that the mix draws.
MIX_TOKENS = 0.6
# Url rules as verdict, host and path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by an overlap of 80 % or more of their two-word shingles."""
    return near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=2, percent=80)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words that ten-word passages of benchmark items cover."""
    found = benchmark_overlap(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        items_digest("items").alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with every 400-byte passage that occurs more than once cut out."""
    cut = remove_repeated_passages(spark, _table(spark, folder, "documents"), keep_text=False)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      "kept_sha256")


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from succinct token shards, with a checksum of their token ids."""
    manifest = write_tokens(spark, _table(spark, folder, "documents"), new_work_path(spark, "tokens"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_tokens(manifest).drop("path")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from WARC archives, where equal payloads are stored once."""
    archives = write_warc(spark, _table(spark, folder, "pages"), new_work_path(spark, "warc"))
    return read_warc(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the probability that gives sources, languages and text forms their shares."""
    documents = _table(spark, folder, "documents")
    return mix_to_targets(spark, with_topic(documents), MIX, MIX_TOKENS,
                          tempered=MIX_TEMPERED)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label grouped by a cosine of 0.98 or more."""
    return embedding_duplicates(spark, _table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of all documents is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = labelled_texts(documents, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(documents, learn_grammar(spark, labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked, by rules and by the reputation of its host."""
    return judge_urls(spark, _table(spark, folder, "pages"), noisy_page(F.col("html")), URL_RULES).drop("low")


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept or dropped by their perplexity under a model of documents labelled good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return filter_by_perplexity(spark, _table(spark, folder, "documents"), trusted)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the counts that quality thresholds use, and whether they pass them."""
    return apply_quality_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(spark, _table(spark, folder, "documents"), least=100, longest=5, top=2000)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 16 clusters, with a checksum of each cluster's centroid."""
    clustered = cluster_embeddings(spark, _table(spark, folder, "embeddings"))
    listed = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(listed, 256).alias("centroid_sha256"))
