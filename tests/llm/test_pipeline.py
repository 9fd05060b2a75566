"""Integration tests for the corpus pipeline, where each stage reads the previous stage's output."""

from itertools import islice

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from dispense_recon.llm.queries import PACKING_TOKENIZER
from dispense_recon.llm.tasks import settle
from dispense_recon.llm.tokens import resolve_vocabulary_path
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_unique_text,
    table,
    with_conflicting_columns,
)

PASSAGE = make_unique_text(3000, 60)
# Synthetic documents, one or two to trigger each filtering stage.
SEEDED_DOCUMENTS = [
    (2001, "buy now " * 80),
    (2002, make_unique_text(2002, 200)),
    (2003, make_unique_text(2002, 200)),
    (2004, make_unique_text(2002, 200).replace("w2002x100 ", "other ")),
    (2005, f"{make_unique_text(2005, 70)}\n{PASSAGE}"),
    (2006, f"{PASSAGE}\n{make_unique_text(2006, 70)}"),
    (2007, f"{PASSAGE}\n{make_unique_text(2007, 49)}"),
]


@pytest.fixture(scope="module")
def source(spark, small_sample, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    extra_docs_df = table(
        spark, "doc_id long, text string", [*SEEDED_DOCUMENTS, *EDGE_CASE_DOCUMENTS]
    )
    docs_df = spark.read.parquet(f"{small_sample}/documents.parquet")
    docs_df = with_conflicting_columns(
        docs_df.unionByName(extra_docs_df, allowMissingColumns=True)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.read.parquet(f"{small_sample}/labels.parquet").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, source) -> dict:
    stage_outputs = {"documents": spark.read.parquet(f"{source}/documents.parquet")}
    for name, stage in STAGES:
        stage(spark, [*stage_outputs.values()][-1], source).write.parquet(
            f"{source}/{name}"
        )
        stage_outputs[name] = spark.read.parquet(f"{source}/{name}")
    return stage_outputs


def collect_seeded_documents(docs_df) -> list[tuple]:
    return to_sorted_rows(
        docs_df.where("doc_id BETWEEN 2000 AND 2999"), "doc_id", "text"
    )


def test_all_stages_except_last_preserve_schema(results):
    assert len({tuple(docs_df.dtypes) for docs_df in [*results.values()][:-1]}) == 1


def test_each_filter_removes_only_its_target_content(results):
    assert collect_seeded_documents(results["quality_rules"]) == SEEDED_DOCUMENTS[1:]
    assert collect_seeded_documents(results["near_duplicates"]) == [
        SEEDED_DOCUMENTS[1],
        *SEEDED_DOCUMENTS[4:],
    ]
    deduplicated_rows = [
        (2005, make_unique_text(2005, 70)),
        (2006, make_unique_text(2006, 70)),
    ]
    assert collect_seeded_documents(results["substring_dedup"]) == [
        SEEDED_DOCUMENTS[1],
        *deduplicated_rows,
    ]
    assert results["substring_dedup"].where("NOT n_chars <=> length(text)").isEmpty()
    assert results["substring_dedup"].count() > 0.75 * results["documents"].count()


def test_mixing_downsamples_and_packing_covers_all_sampled_documents(results):
    input_rows, sampled_rows = (
        to_sorted_rows(results[name], "doc_id", "text")
        for name in ("substring_dedup", "mixing")
    )
    assert set(sampled_rows) < set(input_rows) and len(sampled_rows) == len(
        set(sampled_rows)
    )
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in sampled_rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        ]
    pieces = []
    for sequence in results["packing"].collect():
        ids, n_tokens = iter(sequence.input_ids), sequence.n_tokens
        piece_metadata = zip(
            sequence.doc_ids, sequence.piece_starts, sequence.piece_lengths, strict=True
        )
        pieces += [
            (doc_id, start, list(islice(ids, length)))
            for doc_id, start, length in piece_metadata
        ]
        assert list(ids) == [0] * (0 if n_tokens.bit_count() == 1 else 2048 - n_tokens)
    assert sort_rows(pieces) == sort_rows(expected)


def test_texts_with_same_id_and_32_bit_hash_collision_stay_distinct(spark, source):
    left_text = F.concat(
        F.lit(f"{make_unique_text(1, 200)} "), F.col("id").cast("string")
    )
    right_text = F.concat(
        F.lit(f"{PASSAGE} {make_unique_text(2, 60)} "), F.col("id").cast("string")
    )
    left_df, right_df = (
        spark.range(300_000).select(
            text_col.alias(name), F.hash(text_col).alias("short_hash")
        )
        for name, text_col in (("ours", left_text), ("theirs", right_text))
    )
    _, first_text, second_text = left_df.join(right_df, "short_hash").first()
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(7, first_text), (7, second_text), SEEDED_DOCUMENTS[4]],
    )
    for _, stage in STAGES[1:3]:
        docs_df = settle(stage(spark, docs_df, source), "stage")
    assert to_sorted_rows(docs_df.where("doc_id = 7"), "text") == [
        (first_text,),
        (second_text[len(PASSAGE) + 1 :],),
    ]


def test_end_to_end_run_matches_stage_by_stage_output(spark, source, results):
    assert to_sorted_rows(run(spark, source)) == to_sorted_rows(results["packing"])


def test_empty_corpus_returns_no_sequences(spark, small_sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{small_sample}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert run(spark, str(tmp_path)).collect() == []
