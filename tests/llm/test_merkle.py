"""Tests for the Merkle manifest and audit against a pure-Python reference implementation."""

from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from dispense_recon.llm.merkle import (
    Manifest,
    MerkleTreeConfig,
    audit_documents,
    write_manifest,
)
from dispense_recon.llm.queries import manifest_audit
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_tree_levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], arity)])
    return levels


def compute_proof_and_root(
    levels: list[list[str]], index: int, node_hash: str, arity: int
) -> tuple[str, str]:
    proof = ""
    for level in levels[:-1]:
        group_start = index - index % arity
        left_siblings = level[group_start:index]
        right_siblings = level[index + 1 : group_start + arity]
        proof += "".join(left_siblings + right_siblings)
        node_hash = digest(*left_siblings, node_hash, *right_siblings)
        index = index // arity
    return proof, node_hash


def reference_audit(
    rows: list[tuple], modify_row=lambda row: row, arity: int = 8
) -> list[tuple]:
    keyed_leaves = sort_rows(
        (row[2], row[0], hash_leaf(row), hash_leaf(modify_row(row))) for row in rows
    )
    shards = [list(shard) for _, shard in groupby(keyed_leaves, lambda row: row[0])]
    shard_trees = [
        build_tree_levels([row[2] for row in shard], arity) for shard in shards
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in shard_trees], arity)
    audit_rows, root = [], top_tree[-1][0]
    for shard_index, (shard, tree) in enumerate(zip(shards, shard_trees, strict=True)):
        for leaf_index, (_, doc_id, leaf, audited_leaf) in enumerate(shard):
            shard_proof, computed_root = compute_proof_and_root(
                tree, leaf_index, audited_leaf, arity
            )
            top_proof, computed_root = compute_proof_and_root(
                top_tree, shard_index, computed_root, arity
            )
            audit_rows.append(
                (
                    doc_id,
                    leaf,
                    tree[-1][0],
                    root,
                    shard_proof + top_proof,
                    computed_root,
                    computed_root == root,
                )
            )
    return sort_rows(audit_rows)


def make_sharded_documents(shard_sizes: dict[str | None, int]) -> list[tuple]:
    languages = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(languages)
    ]


def every_third_in_lower_case(row: tuple) -> tuple:
    return (*row[:4], row[4].lower()) if row[0] % 3 == 0 else row


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [
        ({"en": 1}, 8),
        ({None: 9}, 8),
        ({None: 2, "": 1, "Z": 8, "a": 9, "é": 65, "\uff5e": 1, "\U0001f9e4": 64}, 8),
        ({f"l{n}": 1 + n % 4 for n in range(10)}, 3),
    ],
    ids=[
        "a lone leaf",
        "one shard",
        "full and short runs",
        "several levels of subroots",
    ],
)
def test_proofs_and_recomputed_roots_match_reference(spark, tmp_path, sizes, arity):
    rows = make_sharded_documents(sizes)
    manifest = write_manifest(
        table(spark, DOCUMENTS_SCHEMA, rows),
        str(tmp_path),
        MerkleTreeConfig(arity=arity),
    )
    # Deliberately corrupted for the test.
    corrupted_df = table(spark, DOCUMENTS_SCHEMA, map(every_third_in_lower_case, rows))
    expected = reference_audit(rows, every_third_in_lower_case, arity)
    audit_df = audit_documents(manifest, corrupted_df)
    assert "UnionLoop" in get_physical_plan(audit_df)
    assert to_sorted_rows(audit_df) == expected
    assert Manifest(spark, str(tmp_path)).root() == expected[0][3]


def test_edge_case_rows_are_hashed_as_regular_leaves(spark, tmp_path):
    rows = [(doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_DOCUMENTS]
    rows += [(5, "-", None, -1, "1:-"), (5, "", "", 0, "-"), *[(None,) * 5] * 20]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    audit_df = audit_documents(
        write_manifest(docs_df.repartition(5), str(tmp_path)), docs_df
    )
    assert to_sorted_rows(audit_df) == reference_audit(rows)


def test_missing_changed_and_added_documents_fail_verification(spark, tmp_path):
    rows = [(n, "web", "en", 1, text) for n, text in enumerate("abcd")]
    manifest = write_manifest(table(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path))
    modified_rows = [
        rows[0],
        (1, "web", "de", 1, "b"),
        rows[3],
        (3, "web", "en", 1, "x"),
        (9, *rows[0][1:]),
    ]
    audit_df = audit_documents(manifest, table(spark, DOCUMENTS_SCHEMA, modified_rows))
    status_df = audit_df.selectExpr(
        "doc_id", "isnull(leaf) a", "isnull(folded_root) b", "verified"
    )
    assert to_sorted_rows(status_df) == [
        (0, False, False, True),
        (1, False, False, False),
        (2, False, True, False),
        (3, False, False, True),
        (3, True, True, False),
        (9, True, True, False),
    ]


def test_empty_input_has_no_root_or_proofs(spark, tmp_path):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [])
    manifest = write_manifest(docs_df, str(tmp_path))
    assert manifest.root() is None
    assert audit_documents(manifest, docs_df).collect() == []


def test_audits_full_sample_beyond_cte_recursion_row_limit(
    spark, spark_settings, medium_sample
):
    docs_df = spark.read.parquet(f"{medium_sample}/documents.parquet").select(
        *MerkleTreeConfig().fields
    )
    corrupted_df = docs_df.withColumn("n_chars", F.expr("n_chars + doc_id % 2"))
    expected = reference_audit(
        to_sorted_rows(docs_df), lambda row: (*row[:3], row[3] + row[0] % 2, row[4])
    )
    with spark_settings({"spark.sql.cteRecursionRowLimit": "500"}):
        actual = to_sorted_rows(manifest_audit(docs_df, corrupted_df))
    assert actual == [(*row[:4], digest(row[4]), *row[5:]) for row in expected]
