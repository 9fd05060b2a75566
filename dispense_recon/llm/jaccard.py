"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

Two documents are *linked* if their Jaccard similarity meets the threshold.

1. Prune documents that have too many corpus-unique shingles to meet the threshold, using a cheap
   count over all documents. Deduplicate identical shingle sets into a single node.
2. Compute shingle frequencies over the nodes and index each node by the token-combination
   signatures of its prefix (see `signatures`). Nodes that share a signature are candidates.
3. Verify each node against a single candidate, its pivot. This connects a cluster of near
   duplicates of any size with one comparison per node.
4. Texts generated from the same template link to each other more often than to their pivot. Such a
   *crowd* is hash-partitioned into blocks twice, and links in the overlapping blocks connect it.
5. Verify all candidates that are still in different components, in tiles (block pairs) of bounded
   size. A tile only emits links that merge two components, so no stage produces a row for every
   pair in a cluster.
6. If link counts are requested, verify all candidates in such tiles and emit a sum per node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.components import find_connected_components
from dispense_recon.llm.documents import (
    KEY,
    measure_corpus_size,
    join_annotations,
    wrapped,
)
from dispense_recon.llm.occurrences import HashedItems, occurrences
from dispense_recon.llm.signatures import prefix_signatures
from dispense_recon.llm.tasks import (
    Columns,
    to_list_array,
    map_groups,
    map_partitions,
    map_text_slices,
    settle,
)
from dispense_recon.llm.words import (
    concat_ranges,
    rolling_hashes,
    split_words,
    segment_sums,
)
from dispense_recon.operators.joins import lookup_join

_SHINGLE_SETS_SCHEMA = "doc_id long, key_id long, key_text long, size long, fingerprint binary, shingles array<long>"
_INDEX_SCHEMA = "node long, size long, typicality double, shingles array<long>, signatures array<long>"
_TILE_KEY = ("low", "high")
# Each set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_WEIGHT = 250
_CROWD_REPLICATION_FACTOR = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity and partitioning settings. Only the first two fields affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Shingles with a frequency above the first limit are indexed in pairs, above the second in triples.
    class_limits: tuple[int, ...] = (16, 4096)
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def links(self, overlap, size, other_size):
        """Check if the overlap and set sizes meet the threshold. Accepts arrays or Spark columns."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)


def jaccard_components(
    docs: DataFrame, join: JaccardJoin = JaccardJoin(), count_links: bool = False
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    A document's shingle set is its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased. A shorter text is a single shingle. A text that is null or has no words has no
    shingles and is never linked. Shingles are compared by 64-bit hash.

    Returns, for each input row, `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `component_size` (its row count). Repeated rows are treated as duplicates of each
    other. Rows with a null or non-unique id are handled like any other, and a component with only
    null ids has a null `component_id`. Other columns are ignored. Texts are processed whole, so
    memory use is proportional to the longest text.

    `count_links` adds `n_links`: the number of other rows, including exact duplicates, that a row
    is directly linked to. Unlike clustering alone, this compares every pair of distinct texts in a
    near-duplicate cluster. The comparisons are distributed over tiles, and pairs are never
    materialized as rows.
    """
    return _assign_components(docs, join, count_links).drop(*KEY, "leads")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row with the smallest id per `jaccard_components` cluster, with all its columns."""
    leader_keys = _assign_components(docs, join).where("leads").select(*KEY)
    tie_breaker = F.col("doc").dropFields("text").cast("string")
    deduplicated = (
        wrapped(docs).groupBy(*KEY).agg(F.min_by("doc", tie_breaker).alias("doc"))
    )
    return deduplicated.join(leader_keys.distinct(), list(KEY), "left_semi").select(
        "doc.*"
    )


def _assign_components(
    docs: DataFrame, join: JaccardJoin, count_links: bool = False
) -> DataFrame:
    shingle_sets = _build_shingle_sets(
        docs.select(F.col("doc_id").cast("long"), "text"), join
    )
    nodes = (
        shingle_sets.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("rows"),
            F.min(F.struct(F.isnull("doc_id").alias("no_id"), *KEY)).alias("leader"),
            F.first("shingles").alias("shingles"),
        )
    )
    index = _index(nodes.select("node", "size", "shingles"), join)
    pivots = _select_pivots(index)
    pivot_links = settle(_find_pivot_links(index, pivots, join), "pivot-links")
    crowd_links = _joining_links(
        _build_crowd_tiles(index, pivots, pivot_links, join), join
    )
    initial_components = find_connected_components(pivot_links.union(crowd_links))
    remaining_links = _joining_links(
        _build_tiles(index, pivots, initial_components, join), join
    )

    labelled = nodes.selectExpr("fingerprint", "rows", "leader", "node")
    for labels in (initial_components, find_connected_components(remaining_links)):
        labelled = lookup_join(labelled, labels, ["node"], "left")
        labelled = labelled.withColumn("node", F.coalesce("component", "node")).drop(
            "component"
        )
    component_stats = labelled.groupBy("node").agg(
        F.min("leader").alias("leader"), F.sum("rows").alias("rows")
    )
    members = lookup_join(
        labelled.select("fingerprint", "node"), component_stats, ["node"]
    )
    if count_links:
        members = members.join(
            _count_links_per_node(nodes, index, pivots, join), "fingerprint"
        )
    return lookup_join(
        shingle_sets.drop("shingles"), members, ["fingerprint"], "left"
    ).selectExpr(
        *KEY,
        "doc_id",
        "size AS n_shingles",
        "CASE WHEN leader IS NULL THEN doc_id WHEN NOT leader.no_id THEN leader.key_id END"
        " AS component_id",
        "coalesce(rows, 1) AS component_size",
        "coalesce(leader.key_id = key_id AND leader.key_text = key_text, true) AS leads",
        *(["coalesce(links, 0) AS n_links"] if count_links else []),
    )


def _build_shingle_sets(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute each row's id and set size, plus its shingle set and fingerprint unless it is pruned.

    A lower bound on a document's corpus-unique shingles is enough to prune it, so they are only
    counted in a sample of the hash range. The sample fraction is a few times the fraction of
    shingles that a matching document may lack.
    """
    sample_fraction = min(float(4 * (1 - join.ratio)) + 0.01, 1.0)
    extract = partial(_hash_shingles, width=join.shingle_words, share=sample_fraction)
    unique_shingles = occurrences(
        docs,
        extract,
        round(measure_corpus_size(docs).words * sample_fraction),
        repeated=False,
    )
    unique_shingles = settle(
        unique_shingles.groupBy(*KEY).agg(F.count("*").alias("own")), "own-shingles"
    )
    texts = join_annotations(docs, unique_shingles).selectExpr(
        *KEY, "doc.*", "coalesce(own, 0) AS own"
    )
    shingle_sets = map_text_slices(
        texts, partial(_build_set_records, join=join), _SHINGLE_SETS_SCHEMA
    )
    return settle(
        shingle_sets.withColumn("row", F.monotonically_increasing_id()), "shingle-sets"
    )


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the set sizes."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.firsts, counts)
    hashes = next(rolling_hashes(words, starts, starts + np.repeat(widths, counts)))
    ends = np.cumsum(counts)
    for text_hashes in np.split(hashes, ends):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[(ends - counts)[counts > 0]] = True
    return hashes[is_first], segment_sums(is_first, counts)


def _hash_shingles(texts: pa.Array, width: int, share: float) -> HashedItems:
    shingles, sizes = _compute_shingles(texts, width)
    is_sampled = (shingles >> 48) < share * (1 << 16)
    return HashedItems(
        segment_sums(is_sampled, sizes), shingles[is_sampled], shingles[is_sampled], 0
    )


def _build_set_records(docs: pa.RecordBatch, join: JaccardJoin) -> Columns:
    shingles, sizes = _compute_shingles(docs["text"], join.shingle_words)
    max_overlap = sizes - docs["own"].to_numpy()
    can_link = (sizes > 0) & join.links(max_overlap, sizes, max_overlap)
    shingle_sets = zip(np.split(shingles, np.cumsum(sizes)[:-1]), can_link, strict=True)
    return {
        **{name: docs[name] for name in ("doc_id", *KEY)},
        "size": sizes,
        "fingerprint": [
            xxhash.xxh3_128_digest(hashes) if linkable else None
            for hashes, linkable in shingle_sets
        ],
        "shingles": to_list_array(
            shingles[np.repeat(can_link, sizes)].view(np.int64), sizes * can_link
        ),
    }


def _index(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Build the index of nodes that have signatures, with their signatures and shared shingles."""
    tokens = nodes.select("node", "size", F.explode("shingles").alias("token"))
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    shared_tokens = (
        lookup_join(tokens, frequencies.where("frequency > 1"), ["token"])
        .groupBy("node", "size")
        .agg(F.collect_list(F.struct("token", "frequency")).alias("shared"))
        .where(
            join.links(F.size("shared").cast("long"), F.col("size"), F.size("shared"))
        )
        .select("node", "size", "shared.token", "shared.frequency")
    )
    return settle(
        map_partitions(
            shared_tokens, partial(_compute_signatures, join=join), _INDEX_SCHEMA
        ),
        "shingle-index",
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], join: JaccardJoin
) -> Iterator[Columns]:
    signature_fn = partial(
        prefix_signatures, threshold=join.ratio, class_limits=join.class_limits
    )
    for batch in batches:
        signatures, typicality = [], []
        for size, *list_scalars in zip(
            batch["size"].to_pylist(), batch["token"], batch["frequency"]
        ):
            tokens, frequencies = (scalar.values.to_numpy() for scalar in list_scalars)
            order = np.lexsort((tokens, frequencies))
            node_signatures = signature_fn(
                size, tokens[order].tolist(), frequencies[order].tolist()
            )
            signatures.append(np.fromiter(node_signatures, np.int64))
            typicality.append(np.log(frequencies[order]).sum() / size)
        yield {
            "node": batch["node"],
            "size": batch["size"],
            "typicality": typicality,
            "shingles": batch["token"],
            "signatures": signatures,
        }


def _select_pivots(index: DataFrame) -> DataFrame:
    """Select each node's `pivot`: the most typical node that shares its most frequent signature.

    Among near duplicates, the most typical one (the one with the most frequent shingles) is the
    original that the others were derived from, or the closest text to it.
    """
    postings = index.select(
        "node", "typicality", F.explode("signatures").alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.max_by("node", "typicality").alias("pivot")
    )
    candidates = lookup_join(
        postings, signature_stats.where("holders > 1"), ["signature"]
    ).where("node != pivot")
    return settle(
        candidates.groupBy("node").agg(F.max_by("pivot", "holders").alias("pivot")),
        "pivots",
    )


def _find_pivot_links(
    index: DataFrame, pivots: DataFrame, join: JaccardJoin
) -> DataFrame:
    sets = index.select("node", "size", "shingles")
    pairs = lookup_join(
        pivots.join(sets, "node"), sets.toDF("pivot", "its_size", "its_set"), ["pivot"]
    )
    overlap = F.size(F.array_intersect("shingles", "its_set")).cast("long")
    linked = pairs.where(join.links(overlap, F.col("size"), F.col("its_size")))
    return linked.selectExpr("node AS a", "pivot AS b")


def _build_crowd_tiles(
    index: DataFrame, pivots: DataFrame, pivot_links: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Hash-partition each crowd into single-block tiles, `_CROWD_REPLICATION_FACTOR` times.

    The nodes that share a pivot form a *crowd* if those not linked to it fill more blocks than the
    replication factor. Otherwise, comparing all pairs of blocks is no more expensive.
    """
    sized_nodes = pivots.join(index.select("node", "size"), "node")
    members = sized_nodes.join(pivot_links.toDF("node", "joined"), "node", "left")
    block_fraction = F.greatest("size", F.lit(_MIN_WEIGHT)) / join.block_shingles
    pivot_stats = members.groupBy("pivot").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks"),
        F.sum(F.when(F.isnull("joined"), block_fraction)).alias("apart"),
    )
    crowd_members = lookup_join(
        members,
        pivot_stats.where(F.col("apart") > _CROWD_REPLICATION_FACTOR),
        ["pivot"],
    )
    # Materializing gives Spark size statistics, so it avoids shuffling the index for few or no crowds.
    crowd_index = index.join(
        settle(crowd_members.drop("size", "apart"), "crowds"), "node"
    )
    block_id = F.expr("xxhash64(pivot, deal, pmod(xxhash64(node, deal), blocks))")
    return crowd_index.withColumn(
        "deal", F.explode(F.lit(list(range(_CROWD_REPLICATION_FACTOR))))
    ).select(
        *index.columns,
        F.coalesce("joined", "node").alias("component"),
        *(block_id.alias(name) for name in ("block", *_TILE_KEY)),
    )


def _joining_links(tiles: DataFrame, join: JaccardJoin) -> DataFrame:
    return map_groups(
        tiles, _TILE_KEY, partial(_verify_tile, join=join), "a long, b long"
    )


def _count_links_per_node(
    nodes: DataFrame, index: DataFrame, pivots: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return each node's `fingerprint` with the number of `links` that each of its rows has."""
    empty_components = index.selectExpr("node", "node AS component").limit(0)
    tiles = _build_tiles(
        index.join(nodes.select("node", "rows"), "node"), pivots, empty_components, join
    )
    tile_counts = map_groups(
        tiles, _TILE_KEY, partial(_count_tile_links, join=join), "node long, links long"
    )
    cross_node_counts = tile_counts.groupBy("node").agg(
        F.sum("links").alias("to_others")
    )
    return nodes.join(cross_node_counts, "node", "left").selectExpr(
        "fingerprint", "rows - 1 + coalesce(to_others, 0) AS links"
    )


def _build_tiles(
    index: DataFrame, pivots: DataFrame, components: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Replicate the index into tiles so that linked nodes in different components share one tile.

    A *family* is either a component that fills at least half a block, or the remaining nodes of one
    pivot (identified by a negative id). Each family is partitioned into blocks of bounded weight.
    A node is paired with the blocks of every family in which it has a candidate that is in another
    component and passes the size filter.
    """
    numerator, denominator = join.ratio.as_integer_ratio()
    large_components = (
        components.join(index.select("node", "size"), "node")
        .groupBy("component")
        .agg(F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))).alias("weight"))
        .where(2 * F.col("weight") >= join.block_shingles)
        .selectExpr("component", "component AS family")
    )
    labels = settle(
        lookup_join(components, large_components, ["component"], "left"), "labels"
    )
    members = index.join(pivots, "node", "left").join(labels, "node", "left")
    members = members.selectExpr(
        "node",
        "size",
        "signatures",
        "coalesce(component, node) AS component",
        "coalesce(family, -1 - coalesce(pivot, node)) AS family",
        f"greatest(size(shingles), size(signatures), {_MIN_WEIGHT}) AS weight",
        f"size(shingles) * {numerator + denominator}L div {numerator} - size AS largest_partner",
    )
    members = settle(members, "families")

    postings = members.withColumn("signature", F.explode("signatures")).drop(
        "signatures"
    )
    signature_stats = postings.groupBy("signature", F.col("family").alias("other")).agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole"
        ),
        F.min("size").alias("least"),
        F.max("largest_partner").alias("most"),
    )
    candidate_families = (
        lookup_join(postings, signature_stats, ["signature"])
        .where("sole IS NULL OR sole != component")
        .where("least <= largest_partner AND size <= most")
        .select("node", "family", "other")
        .distinct()
    )
    num_blocks = members.groupBy("family").agg(
        F.ceil(F.sum("weight") / join.block_shingles)
    )
    candidate_families = lookup_join(
        candidate_families, num_blocks.toDF("family", "blocks"), ["family"]
    )
    tile_assignments = lookup_join(
        candidate_families, num_blocks.toDF("other", "other_blocks"), ["other"]
    ).selectExpr(
        "node",
        "xxhash64(family, pmod(xxhash64(node), blocks)) AS block",
        "explode(transform(sequence(0L, other_blocks - 1), n -> xxhash64(other, n))) AS visited",
    )
    labelled_index = index.join(members.select("node", "component"), "node")
    return lookup_join(tile_assignments, labelled_index, ["node"]).withColumns(
        {"low": F.least("block", "visited"), "high": F.greatest("block", "visited")}
    )


def _verify_tile(tile: pa.Table, join: JaccardJoin) -> Columns:
    """Return a minimal set of edges (a spanning forest) that merges the tile's linked components."""
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row, linked_rows in _verify_candidate_pairs(tile, labels, join):
        if len(linked_rows):
            labels[np.isin(labels, labels[linked_rows])] = labels[row]
    src, dst = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return {"a": src, "b": dst}


def _count_tile_links(tile: pa.Table, join: JaccardJoin) -> Columns:
    """For each node, sum the row counts of the nodes it is linked to in this tile."""
    nodes = tile["node"].to_numpy()
    row_counts = tile["rows"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    for row, linked_rows in _verify_candidate_pairs(tile, nodes, join):
        link_counts[row] += row_counts[linked_rows].sum()
        link_counts[linked_rows] += row_counts[row]
    return {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}


def _verify_candidate_pairs(
    tile: pa.Table, groups: np.ndarray, join: JaccardJoin
) -> Iterator[tuple[int, np.ndarray]]:
    """Verify candidate pairs across two blocks, or within one, skipping pairs in the same group.

    Yields a row index with the indices of its linked rows. The caller may merge `groups` in place
    while iterating.
    """
    shingle_bits = _build_bitsets(tile["shingles"])
    signature_bits = _build_bitsets(tile["signatures"])
    sizes = tile["size"].to_numpy()
    block_ids = tile["block"].to_numpy()
    is_pending = block_ids == tile["high"][0].as_py()
    for row in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (groups != groups[row]))
        candidates = candidates[
            _count_intersections(signature_bits, row, candidates) > 0
        ]
        yield row, candidates[
            join.links(
                _count_intersections(shingle_bits, row, candidates),
                sizes[row],
                sizes[candidates],
            )
        ]


def _build_bitsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Encode each list as a bitset, with one bit per value that appears in at least two lists."""
    lists = lists.combine_chunks()
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    row_indices = pc.list_parent_indices(lists).to_numpy()[is_shared[codes]]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]].astype(np.uint64)
    bitsets = np.zeros((len(lists), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row_indices, bit_indices >> 6), np.uint64(1) << (bit_indices & 63)
    )
    return bitsets


def _count_intersections(
    bitsets: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    nonzero_columns = np.flatnonzero(bitsets[row])
    intersections = (
        bitsets[np.ix_(other_rows, nonzero_columns)] & bitsets[row, nonzero_columns]
    )
    return np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
