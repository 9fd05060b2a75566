"""Queries that run the operators on the full tables of a source directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.llm.chat import compute_conversation_digests, format_conversations
from dispense_recon.llm.jaccard import JaccardJoin, jaccard_components
from dispense_recon.llm.language import fit_language_model, identify_languages
from dispense_recon.llm.main_text import extract_main_text
from dispense_recon.llm.merkle import audit_documents, write_manifest
from dispense_recon.llm.mixing import (
    DomainClassifier,
    MixtureConfig,
    fit_domain_classifier,
    compute_mixing_rates,
)
from dispense_recon.llm.packing import pack_documents
from dispense_recon.llm.phrases import mine_collocations
from dispense_recon.llm.quality import assess_quality
from dispense_recon.llm.substrings import strip_repeated_spans
from dispense_recon.llm.tokens import resolve_vocabulary_path
from dispense_recon.llm.top_k import is_finite, top_k_search
from dispense_recon.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from dispense_recon.llm.warc import read_warc, write_warc
from dispense_recon.llm.words import extract_words
from dispense_recon.operators.joins import lookup_join
from dispense_recon.sources.workspace import materialize, new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Share of training tokens per domain: high-quality text by language, plus a little low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.13, LOW_QUALITY: 0.02}

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table at `<source>/<name>.parquet`."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def repetition_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's size and repetition metrics and whether it passes the quality rules."""
    return assess_quality(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_words",
        "longest_repeat",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, with components quantized to 1/256 steps."""
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 256)
    )
    finite_df = read_table(spark, source, "embeddings").where(
        is_finite(F.col("embedding"))
    )
    vectors_df = finite_df.select("vec_id", quantized.alias("embedding"))
    return top_k_search(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's sequence and offset after packing into 2,048-token sequences."""
    docs = read_table(spark, source, "documents")
    return pack_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER), carry=F.crc32
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 25% holdout set."""
    docs = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def formatted_conversation_figures(turns: DataFrame) -> DataFrame:
    """Format each conversation and compute validation digests from its token ids and loss mask."""
    vocabulary_path = resolve_vocabulary_path(CHAT_VOCABULARY)
    return compute_conversation_digests(
        format_conversations(turns, vocabulary_path), vocabulary_path
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, source, "pages"))


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in repeated spans and compute a digest of the remaining words."""
    stripped_df = strip_repeated_spans(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        F.expr(
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        extract_words("kept_text").alias("kept"),
    )
    return stripped_df.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip pages through WARC archives and resolve revisit records to their responses."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, source, "pages"), archive_dir)
    digests_df = read_warc(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "coalesce(refers_to_record, record_id) AS response",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    records_df = materialize(digests_df, "archived-records")
    responses_df = records_df.where("record_type = 'response'")
    targets_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = lookup_join(revisits_df, targets_df, ["response"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.9 on 3-word shingles."""
    join_config = JaccardJoin(shingle_words=3, threshold=0.9)
    return jaccard_components(read_table(spark, source, "documents"), join_config)


def domain_mixing_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-document sampling rates that match `DOMAIN_WEIGHTS` at the corpus's token count."""
    docs = read_table(spark, source, "documents")
    rates_df = compute_mixing_rates(
        docs, domain_classifier(spark, source), MixtureConfig(DOMAIN_WEIGHTS)
    )
    share_columns = (
        F.coalesce(F.col("posteriors")[domain], F.lit(0.0)).alias(f"share_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return rates_df.select("doc_id", "n_tokens", "rate", "copies", *share_columns)


def domain_classifier(spark: SparkSession, source: str) -> DomainClassifier:
    """Fit a domain classifier on the `labels` table, with one class per language plus low quality."""
    docs = read_table(spark, source, "documents")
    quality_labels_df = read_table(spark, source, "labels")
    min_quality_df = quality_labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("mark")
    )
    domain_labels_df = lookup_join(
        docs.select("doc_id", "lang"), min_quality_df, ["doc_id"]
    ).selectExpr(
        "doc_id",
        f"CASE mark WHEN 0 THEN '{LOW_QUALITY}' WHEN 1 THEN lang END AS domain",
    )
    return fit_domain_classifier(docs, domain_labels_df)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page URL by `URL_RULES`, falling back to a model fit on their matches."""
    return classify_urls(read_table(spark, source, "pages"), URL_RULES)


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 two- and three-word collocations for each language."""
    return mine_collocations(read_table(spark, source, "documents"))


def manifest_audit(docs: DataFrame, presented_docs: DataFrame) -> DataFrame:
    """Verify `presented_docs` against a manifest built from `docs`, with a digest of each proof."""
    manifest = write_manifest(docs, new_scratch_path(docs.sparkSession, "manifest"))
    return audit_documents(manifest, presented_docs).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "sha2(proof, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )
