"""Prepare a document table for training, from toxicity filtering to token files.

Each stage takes the session, the documents that the stage before it kept, and the folder of the input
tables. ``run`` writes every stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import benchmark_overlap
from salesmart.llm.mixing import mix_to_targets, with_topic
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.queries import MIX, MIX_TEMPERED, MIX_TOKENS
from salesmart.llm.token_store import read_tokens, write_tokens
from salesmart.llm.toxicity import labelled_texts, learn_grammar, score_toxicity
from salesmart.llm.workspace import Workspace
from salesmart.session import new_work_path

TOXIC_SCORE = 0.7


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = Workspace(docs.sparkSession, "rejected").write_side(rejected.select("doc_id"), "ids")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the grammar, learned from labelled ones, finds toxic."""
    grammar = learn_grammar(spark, labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return _without(docs, score_toxicity(docs, grammar).where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(spark, docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, benchmark_overlap(spark, docs, benchmark).where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and text forms."""
    drawn = mix_to_targets(spark, with_topic(docs), MIX, MIX_TOKENS,
                           tempered=MIX_TEMPERED)
    return _without(docs, drawn.where(~F.col("sampled")))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token shards; returns where each document stands in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(spark, docs, new_work_path(spark, "corpus-tokens"), tokenizer, end_id=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    space = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
