"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory. Every stage
except the last preserves its input columns. See the operator docstrings for how nulls, empty texts
and duplicate rows are handled; empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.llm.jaccard import drop_near_duplicates
from dispense_recon.llm.mixing import MixtureConfig, mix_documents
from dispense_recon.llm.packing import pack_into_sequences
from dispense_recon.llm.quality import QualityRules, filter_quality
from dispense_recon.llm.queries import (
    DOMAIN_WEIGHTS,
    PACKING_TOKENIZER,
    domain_classifier,
    read_table,
)
from dispense_recon.llm.substrings import deduplicate_substrings
from dispense_recon.llm.tasks import settle
from dispense_recon.llm.tokens import resolve_vocabulary_path

# Upsampling would reintroduce duplicates, so the target mixture is reached by downsampling only.
MIXTURE = MixtureConfig(DOMAIN_WEIGHTS, budget=0.6, max_rate=1.0)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on 5-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words and drop documents that become too short.

    If the `n_chars` column is present, it is recomputed from the remaining text.
    """
    deduplicated = deduplicate_substrings(docs, min_words=QualityRules().min_words)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents at rates that give each domain its target share of tokens."""
    return mix_documents(docs, domain_classifier(spark, sf_dir), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences, one row each with its token ids and documents."""
    return pack_into_sequences(docs, resolve_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
