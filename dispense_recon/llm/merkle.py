"""Build a Merkle manifest of a dataset and audit copies against it.

Each document is a leaf. The leaves of a shard form a tree whose root is the shard's *subroot*, and
the subroots form a top-level tree with the dataset's *root*. At each level, a *sibling group* of
consecutive nodes shares one parent: the SHA-256 of their concatenated digests in lowercase hex.

The manifest is a table with one row per node, each referencing its parent. An audit is a recursive
query that follows those references from every leaf to the root.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispense_recon.llm.tasks import settle
from dispense_recon.operators.joins import with_match_flag, lookup_join
from dispense_recon.operators.ordered import with_row_numbers

DIGEST_BYTES = 32

# `slot` is a node's index in its sibling group; `children` holds its concatenated child digests.
_NODE_SCHEMA = (
    "node string, parent string, slot int, digest binary, children binary, doc_id long,"
    " tree long, position long, width long"
)
# Shard trees are numbered from 1, in shard order.
_SUBROOT_TREE_ID = 0
_LEAVES_PER_SALT = 512
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns hashed into each leaf, the shard column, and the tree's branching factor."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    shard: str = "lang"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or not self.fields:
            raise ValueError("a run needs room for two nodes, and a leaf needs a field")

    def leaf(self) -> Column:
        """Return a row's digest. Fields are encoded as `<byte length>:<text>`, or `-` if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.unhex(
            F.sha2(
                F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)),
                256,
            )
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. `shape` must match the config it was written with."""

    spark: SparkSession
    folder: str
    shape: MerkleTreeConfig = MerkleTreeConfig()

    def nodes(self) -> DataFrame:
        """Read all nodes. `children` is null for leaves, and `parent` is null for the root."""
        return self.spark.read.schema(_NODE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def root(self) -> str | None:
        """Return the publishable root digest of the whole dataset, or `None` if it is empty."""
        root_row = (
            self.nodes().where("parent IS NULL").select(_as_hex("digest")).first()
        )
        return root_row and root_row[0]


def write_manifest(
    docs: DataFrame, output_dir: str, config: MerkleTreeConfig = MerkleTreeConfig()
) -> Manifest:
    """Build a manifest for `docs` and write it to a new directory, one level at a time.

    Leaves are sorted by `doc_id` and shards by the bytes of their string value, both ascending with
    nulls first. Rows with the same id are sorted by digest, and each duplicate row gets its own
    leaf. Null and empty fields hash differently. Texts are hashed in full, and columns not in the
    config are ignored. An empty input produces no nodes. Only digests are shuffled, and row
    numbering is distributed across tasks regardless of shard size.
    """
    shard_key = F.coalesce(
        F.concat(F.lit("="), F.col(config.shard).cast("string")), F.lit("")
    )
    leaves = settle(
        _compute_leaf_digests(docs, config, shard_key.alias("shard")), "leaves"
    )
    shard_sizes = leaves.groupBy("shard").agg(
        F.count("*").alias("width"), F.lit(0).alias("dataset")
    )
    trees = settle(
        with_row_numbers(shard_sizes, ["dataset"], ["shard"], "tree"), "shards"
    )
    num_shards, max_width = trees.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()

    def write_level(level: DataFrame, prefix: str, height: int) -> DataFrame:
        path = f"{output_dir}/{prefix}-{height}"
        _assign_node_ids(level, height, config.arity, num_shards).write.parquet(path)
        return docs.sparkSession.read.schema(_NODE_SCHEMA).parquet(path)

    def write_parent_levels(level: DataFrame, prefix: str, width: int) -> None:
        height = 0
        while config.arity**height < width:
            height += 1
            level = write_level(
                _build_parent_level(level, config.arity), prefix, height
            )

    numbered_leaves = lookup_join(
        with_row_numbers(leaves, ["shard"], ["doc_id", "digest"], "number"),
        trees,
        ["shard"],
    )
    leaf_level = numbered_leaves.selectExpr(
        "*", "number - 1 AS position", "binary(NULL) AS children"
    )
    write_parent_levels(write_level(leaf_level, "shards", 0), "shards", max_width)

    manifest = Manifest(docs.sparkSession, output_dir, config)
    subroots = (
        manifest.nodes().where("width = 1").selectExpr("digest", "tree - 1 AS position")
    )
    top_tree_cols = {"tree": F.lit(_SUBROOT_TREE_ID), "width": F.lit(num_shards)}
    write_parent_levels(subroots.withColumns(top_tree_cols), "top", num_shards)
    return manifest


def audit_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify documents against a manifest, returning one row per leaf. Digests are hex strings.

    - `doc_id`, `leaf`, `subroot` and `root` come from the manifest.
    - `proof` is the concatenation of the sibling digests, bottom-up and left to right.
    - `folded_root` is the root recomputed from the proof and the document with the leaf's id.
    - `verified` is true if `folded_root` equals `root`.

    `folded_root` is null for a leaf with no matching document. If several documents share the
    leaf's id (including null), the one with an identical digest is used, falling back to the lowest
    digest. Each distinct document not matched to any leaf gets a row with only its `doc_id`.
    `verified` is false for both missing and unmatched documents. Duplicate counts are not checked.
    """
    nodes = manifest.nodes()
    doc_digests = settle(
        _compute_leaf_digests(docs, manifest.shape).distinct(), "presented"
    )
    leaves = settle(
        _with_presented_digests(nodes.where("children IS NULL"), doc_digests), "claims"
    )
    proof_steps = _build_proof_steps(
        leaves, nodes.where("children IS NOT NULL"), manifest.shape.arity
    )

    sibling_window = Window.partitionBy(
        "tree", F.expr(f"position DIV {manifest.shape.arity}")
    )
    group_proof = F.max(F.concat("digest", "siblings")).over(sibling_window)
    leaf_offset = (F.col("position") % manifest.shape.arity * DIGEST_BYTES + 1).cast(
        "int"
    )
    proof = F.overlay(group_proof, F.lit(b""), leaf_offset, DIGEST_BYTES)
    audited = leaves.join(proof_steps.where("arrived").hint("merge"), "node").select(
        "doc_id",
        _as_hex("digest").alias("leaf"),
        _as_hex("subroot").alias("subroot"),
        _as_hex("root").alias("root"),
        _as_hex(proof).alias("proof"),
        _as_hex("folded").alias("folded_root"),
        F.col("folded").eqNullSafe(F.col("root")).alias("verified"),
    )
    matched_digests = leaves.selectExpr("presented AS digest").distinct().hint("merge")
    unmatched_docs = doc_digests.join(matched_digests, "digest", "left_anti")
    failed = unmatched_docs.selectExpr("doc_id", "false AS verified")
    return audited.unionByName(failed, allowMissingColumns=True)


def _compute_leaf_digests(
    docs: DataFrame, config: MerkleTreeConfig, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), config.leaf().alias("digest"), *extra_cols
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    """Build the parent level for every tree that has more than one node at this level."""
    sorted_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
        "digest"
    ]
    sibling_groups = (
        level.where("width > 1")
        .groupBy("tree", "width", F.expr(f"position DIV {arity} AS run"))
        .agg(
            F.aggregate(
                sorted_digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest)
            ).alias("below")
        )
    )
    return sibling_groups.selectExpr(
        "tree",
        "run AS position",
        f"(width + {arity - 1}) DIV {arity} AS width",
        "unhex(sha2(lower(hex(below)), 256)) AS digest",
        "below AS children",
    )


def _assign_node_ids(
    level: DataFrame, height: int, arity: int, num_shards: int
) -> DataFrame:
    """Assign node and parent ids for one level. A subroot's parent is in the top-level tree."""
    parent_sql = f"""
        CASE WHEN width > 1 THEN concat_ws('/', tree, {height + 1}, position DIV {arity})
             WHEN tree != {_SUBROOT_TREE_ID} AND {num_shards} > 1
             THEN concat_ws('/', {_SUBROOT_TREE_ID}, 1, (tree - 1) DIV {arity}) END
    """
    return level.selectExpr(
        f"concat_ws('/', tree, {height}, position) AS node",
        f"{parent_sql} AS parent",
        f"int(IF(width > 1, position, greatest(tree - 1, 0)) % {arity}) AS slot",
        "digest",
        "children",
        "bigint(NULL) AS doc_id" if height else "doc_id",
        *(f"bigint({name}) AS {name}" for name in ("tree", "position", "width")),
    )


def _build_proof_steps(
    leaves: DataFrame, internal_nodes: DataFrame, arity: int
) -> DataFrame:
    """Return one row for each step on the path from each leaf to the root.

    All paths converge near the root, so the join is salted to avoid skew: upper nodes are
    replicated once per salt value (`lane`), and each leaf joins to a single replica.

    Leaves in a sibling group share the rest of their proof, so only the first leaf accumulates it.
    `siblings` stays null for the others, which removes most of the bytes from each step.
    """
    spark = leaves.sparkSession
    max_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    def num_salts_sql(node_col: str) -> str:
        tree, height = (
            f"bigint(split_part({node_col}, '/', {part}))" for part in (1, 2)
        )
        required_salts = (
            f"int(least(pow({arity}, {height}) / {_LEAVES_PER_SALT}, {max_salts}))"
        )
        return f"IF({tree} = {_SUBROOT_TREE_ID}, {max_salts}, greatest({required_salts}, 1))"

    salted_nodes = internal_nodes.selectExpr(
        "*", f"explode(sequence(0, {num_salts_sql('node')} - 1)) AS lane"
    )
    slot_offset = f"climb.slot * {DIGEST_BYTES} + 1"
    query = f"""
        WITH RECURSIVE climb (start, parent, slot, folded, siblings, subroot, root) AS (
            SELECT node, parent, slot, presented, IF(slot = 0 OR width = 1, X'', NULL),
                   IF(width = 1, digest, NULL), IF(parent IS NULL, digest, NULL)
            FROM {{leaves}}
            UNION ALL
            SELECT /*+ MERGE(above) */ climb.start, above.parent, above.slot,
                   unhex(sha2(lower(hex(overlay(above.children, climb.folded, {slot_offset}))), 256)),
                   climb.siblings || overlay(above.children, X'', {slot_offset}, {DIGEST_BYTES}),
                   coalesce(climb.subroot, IF(above.width = 1, above.digest, NULL)),
                   IF(above.parent IS NULL, above.digest, NULL)
            FROM climb JOIN {{branches}} AS above
              ON above.node = climb.parent
             AND above.lane = pmod(hash(climb.start), {num_salts_sql("climb.parent")})
        )
        SELECT start AS node, folded, siblings, subroot, root, parent IS NULL AS arrived
        FROM climb LIMIT ALL
    """
    return spark.sql(query, leaves=leaves, branches=salted_nodes)


def _with_presented_digests(leaves: DataFrame, doc_digests: DataFrame) -> DataFrame:
    """Add `presented`: the digest of the document matched to each leaf, or null if there is none."""
    join_key = {"id": F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))}
    min_digests = (
        doc_digests.withColumns(join_key)
        .groupBy("id")
        .agg(F.min("digest").alias("lowest"))
    )
    flagged_leaves = with_match_flag(
        leaves.withColumns(join_key), doc_digests.hint("merge"), ["digest"], "intact"
    )
    return lookup_join(
        flagged_leaves, min_digests.hint("merge"), ["id"], "left"
    ).selectExpr(
        "* EXCEPT (id, intact, lowest)", "IF(intact, digest, lowest) AS presented"
    )


def _as_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))
