"""Exact self-join of a corpus on the Jaccard similarity of word shingles, as pairs or groups.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. A document that shares a quorum of its prefix shingles is assigned to one block per shingle,
   keyed by the lowest id with that shingle. Every similar pair shares a block; most documents are
   in none.
3. Each block is searched with signature trees, one bounded-size tile at a time. Most blocks fit in
   one tile. For groups, larger blocks are first split into overlapping tiles, which connects a
   cluster of near-duplicates in linear time.
4. Members of a larger block that are still unconnected go through a dual-tree traversal whose
   upper levels are DataFrames. The remaining tile pairs go to the trees, so no link is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from dutybook.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_slices,
    find_runs,
    slice_batches,
)
from dutybook.llm.frequent import collect_most_frequent
from dutybook.llm.shingles import Similarity
from dutybook.llm.signature_tree import Member, link_similar, list_similar, may_match
from dutybook.operators.components import connected_components
from dutybook.operators.running import add_window_measures, total
from dutybook.operators.skew import join_skewed, look_up, repeat_rows
from dutybook.sources.scratch import Scratch, stage

# Maximum number of shingle frequencies to broadcast, at 12 bytes each.
MAX_COMMON_SHINGLES = 1_000_000
# Shingles per tile. Each document counts as at least 1/512 of this, however short it is.
TILE_SHINGLES = 1 << 18

_TILE_MEMBERS = 512
# Log2 of the maximum number of children per node in the DataFrame levels of the tree.
_FAN_OUT_BITS = 5
_LINKS_PER_BATCH = 50_000
_LINKS_SCHEMA = "node bigint, root bigint"
_PAIRS_SCHEMA = "doc_a bigint, doc_b bigint, similarity double"
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, typicality float, quorum bigint, "
    "rare array<bigint>, common array<bigint>"
)


class SimilarPairs(NamedTuple):
    """Similar ``pairs`` of originals, and ``copies``, which maps each document to its original."""

    pairs: DataFrame
    copies: DataFrame


class _Candidates(NamedTuple):
    """Shingle set ``sizes`` per row, the ``copies`` mapping, and block ``members`` with text."""

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
    common_shingles: int = MAX_COMMON_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the documents that have each set.

    ``copies`` maps each ``doc_id`` to its ``original``, the lowest id with an identical set.
    ``pairs`` contains originals ``doc_a`` < ``doc_b`` and their ``similarity``. Rows with a null id
    or no words are excluded from both. n near-duplicates of one text produce n^2 / 2 pairs, so
    prefer ``find_similar_groups`` unless you need the individual pairs.
    """
    with Scratch(docs.sparkSession) as scratch:
        candidates = _generate_candidates(
            docs, similarity, tile_shingles, common_shingles, scratch
        )
        tiles = _assign_overlapping_tiles(candidates.members.filter("tiles = 1"))
        split_members = candidates.members.filter("tiles > 1").withColumn(
            "label", F.col("doc_id")
        )
        if (
            tile_pairs := _find_cross_label_tile_pairs(
                split_members, similarity, tile_shingles, scratch
            )
        ) is not None:
            tiles = tiles.unionByName(tile_pairs)
        matches = _compare_tile_pairs(tiles, similarity, list_similar, _PAIRS_SCHEMA)
        pairs = matches.groupBy("doc_a", "doc_b").agg(
            F.max("similarity").alias("similarity")
        )
        return SimilarPairs(stage(pairs), stage(candidates.copies.distinct()))


def count_links(similar_pairs: SimilarPairs) -> DataFrame:
    """Return ``copies`` with ``n_links``, the number of other documents similar to each one.

    Exact duplicates are counted without generating pairs. Texts that share an id share their links.
    """
    copy_counts = similar_pairs.copies.groupBy("original").agg(
        F.count("*").alias("holders")
    )
    edges = similar_pairs.pairs.selectExpr(
        "stack(2, doc_a, doc_b, doc_b, doc_a) AS (partner, original)"
    )
    neighbour_counts = join_skewed(edges, copy_counts, "original").select(
        "partner", "holders"
    )
    partial_counts = copy_counts.withColumn("holders", F.col("holders") - 1).union(
        neighbour_counts
    )
    link_counts = partial_counts.groupBy("original").agg(
        F.sum("holders").alias("n_links")
    )
    return join_skewed(similar_pairs.copies, link_counts, "original")


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
    common_shingles: int = MAX_COMMON_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the lowest id reachable through similar pairs, including the document's own.
    Null texts and texts without words have no links. Rows with the same id form one node with all
    their links; a row with a null id has no links and a null component. ``tile_shingles`` and
    ``common_shingles`` only affect how work is partitioned. Shingles are compared by 64-bit hash.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    with Scratch(docs.sparkSession) as scratch:

        def find_links(tiles: DataFrame) -> DataFrame:
            return scratch.stage(
                _compare_tile_pairs(tiles, similarity, link_similar, _LINKS_SCHEMA)
            )

        candidates = _generate_candidates(
            docs, similarity, tile_shingles, common_shingles, scratch
        )
        links = find_links(_assign_overlapping_tiles(candidates.members))
        roots = connected_components(links.union(candidates.copies))
        if not (split_members := candidates.members.filter("tiles > 1")).isEmpty():
            tile_pairs = _find_cross_label_tile_pairs(
                _with_component_labels(split_members, roots),
                similarity,
                tile_shingles,
                scratch,
            )
            roots = (
                roots
                if tile_pairs is None
                else connected_components(roots.union(find_links(tile_pairs)))
            )
        return stage(
            _with_component_labels(candidates.sizes, roots).withColumnRenamed(
                "label", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the lowest id per group from ``find_similar_groups``, with all columns.

    Texts without words belong to no group and are kept, as are all rows with a null id.
    """
    duplicate_ids = (
        find_similar_groups(docs, similarity)
        .filter("doc_id > component_id")
        .select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    first_row = F.min_by("row", F.xxhash64("row.text")).alias("row")
    representatives = rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = representatives.groupBy("doc_id").agg(first_row)
    return deduplicated.union(rows.filter("doc_id IS NULL")).select("row.*")


def _generate_candidates(
    docs: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
    common_limit: int,
    scratch: Scratch,
) -> _Candidates:
    texts = select_id_and_text(docs)
    common = _broadcast_common_shingles(texts, similarity, common_limit, scratch)
    sketches = scratch.stage(
        map_slices(texts, partial(_build_sketches, similarity, common), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    originals = scratch.stage(
        valid_sketches.groupBy("digest", "n_shingles", "quorum").agg(
            F.min("doc_id").alias("doc_id"), F.max("typicality").alias("typicality")
        )
    )
    original_ids = originals.select("digest", F.col("doc_id").alias("original"))
    members = scratch.stage(
        _build_block_members(valid_sketches, originals, tile_shingles, scratch)
    )
    return _Candidates(
        sizes=sketches.select("doc_id", "n_shingles"),
        copies=join_skewed(valid_sketches, original_ids, "digest").select(
            "doc_id", "original"
        ),
        members=scratch.stage(_with_texts(members, texts)),
    )


def _broadcast_common_shingles(
    texts: DataFrame, similarity: Similarity, limit: int, scratch: Scratch
) -> Broadcast:
    """Broadcast the most frequent shingles, sorted by hash, with their approximate frequencies.

    Each slice reports only shingles that occur in it at least twice. An omitted shingle is thus in
    at most one document per slice, or ranks below about ``limit`` others, so it is not a hot key.
    """

    def count_repeated_shingles(docs: pa.RecordBatch) -> Columns:
        shingles = np.sort(np.concatenate(similarity.shingles(docs["text"])))
        starts, counts = find_runs(shingles)
        return {
            "shingle": shingles[starts[counts > 1]],
            "frequency": counts[counts > 1],
        }

    slice_counts = map_slices(
        texts.select("text"),
        count_repeated_shingles,
        "shingle bigint, frequency bigint",
    )
    total_counts = scratch.stage(
        slice_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )
    top_shingles = collect_most_frequent(total_counts, "frequency", limit).sort_by(
        "shingle"
    )
    # Append a max-value sentinel so that lookups need no bounds check.
    shingles = np.append(top_shingles["shingle"].to_numpy(), np.iinfo(np.int64).max)
    frequencies = np.append(top_shingles["frequency"].to_numpy(), 0).astype(np.float32)
    return texts.sparkSession.sparkContext.broadcast((shingles, frequencies))


def _build_sketches(
    similarity: Similarity, common: Broadcast, docs: pa.RecordBatch
) -> Columns:
    """Compute each document's shingle set digest, mean log shingle frequency and prefix."""
    common_shingles, common_frequencies = common.value
    sketches = []
    for shingles in similarity.shingles(docs["text"]):
        indices = np.searchsorted(common_shingles, shingles)
        frequencies = common_frequencies[indices] * (
            common_shingles[indices] == shingles
        )
        prefix = similarity.prefix(shingles, frequencies)
        rare, frequent = np.split(
            shingles[prefix], [np.count_nonzero(frequencies == 0)]
        )
        typicality = np.log1p(frequencies).sum() / max(len(shingles), 1)
        digest = xxh3_128_digest(shingles.tobytes())
        quorum = similarity.quorum(len(shingles))
        sketches.append(
            (len(shingles), digest, float(typicality), quorum, rare, frequent)
        )
    column_names = ("n_shingles", "digest", "typicality", "quorum", "rare", "common")
    return {
        "doc_id": docs["doc_id"],
        **dict(zip(column_names, map(list, zip(*sketches)))),
    }


def _count_shared_prefixes(sketches: DataFrame) -> DataFrame:
    """Count the ``shared`` prefix shingles per document and ``block``."""
    shingle_window = Window.partitionBy("shingle")
    id_bounds = {"block": F.min("doc_id"), "last": F.max("doc_id")}
    rare = sketches.select("doc_id", F.explode("rare").alias("shingle"))
    rare_with_bounds = rare.withColumns(
        {name: bound.over(shingle_window) for name, bound in id_bounds.items()}
    )
    common = sketches.select("doc_id", F.explode("common").alias("shingle"))
    common_bounds = common.groupBy("shingle").agg(
        *(bound.alias(name) for name, bound in id_bounds.items())
    )
    shared = rare_with_bounds.unionByName(
        join_skewed(common, common_bounds, "shingle")
    ).filter("block < last")
    return shared.groupBy("doc_id", "block").agg(F.count("*").alias("shared"))


def _build_block_members(
    sketches: DataFrame, originals: DataFrame, tile_shingles: int, scratch: Scratch
) -> DataFrame:
    """Return the originals in each ``block`` of two or more, with its ``tiles`` and ``pivot``.

    Two similar documents still share a block if each drops less than half its quorum. This prunes
    the many blocks that a long text would join because of one coincidental shingle.
    """
    weight = F.greatest("n_shingles", F.lit(tile_shingles // _TILE_MEMBERS))
    doc_stats = originals.groupBy("doc_id").agg(
        F.sum(weight).alias("weight"),
        F.max("typicality").alias("typicality"),
        F.min("quorum").alias("quorum"),
    )
    doc_window = Window.partitionBy("doc_id")
    shared_sum = F.sum("shared")
    window_sums = {
        "in_all": shared_sum.over(doc_window),
        "so_far": shared_sum.over(doc_window.orderBy("shared", "block")),
    }
    doc_blocks = doc_stats.join(_count_shared_prefixes(sketches), "doc_id").withColumns(
        window_sums
    )
    required_blocks = doc_blocks.filter("in_all >= quorum AND 2 * so_far >= quorum")
    members = scratch.stage(
        required_blocks.select("doc_id", "weight", "typicality", "block")
    )
    block_weight = F.sum("weight")
    member_count = F.count("*")
    # Each member of a split block is assigned to two tiles.
    tile_count = F.least(F.ceil(2 * block_weight / tile_shingles), member_count)
    blocks = members.groupBy("block").agg(
        F.when(member_count == 1, 0)
        .when((member_count == 2) | (block_weight <= tile_shingles), 1)
        .otherwise(tile_count)
        .alias("tiles"),
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot"),
    )
    return join_skewed(members.drop("typicality"), blocks.filter("tiles > 0"), "block")


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` column. Rows are deduplicated before the single shuffle this requires."""
    distinct_texts = texts.groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
    return (
        members.join(distinct_texts, "doc_id")
        .withColumn("text", F.explode("texts"))
        .drop("texts")
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``label``, the lowest id that each document is known to be connected to."""
    joined = look_up(df, roots.withColumnRenamed("node", "doc_id"), "doc_id")
    return joined.withColumn("label", F.coalesce("root", "doc_id")).drop("root")


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to two tiles of its block, and replicate the pivot to every tile."""
    tile_ids = [
        F.pmod(F.xxhash64("block", "doc_id", F.lit(salt)), F.col("tiles"))
        for salt in (0, 1)
    ]
    is_pivot = F.expr("tiles > 1 AND doc_id = pivot")
    assigned = members.filter(~is_pivot).withColumn(
        "tile", F.explode(F.array_distinct(F.array(*tile_ids)))
    )
    pivots = repeat_rows(members.filter(is_pivot), F.col("tiles"), "tile")
    return assigned.union(pivots.withColumn("tile", F.col("tile") - 1)).select(
        "block",
        F.col("tile").alias("left"),
        F.col("tile").alias("right"),
        "tile",
        F.col("doc_id").alias("label"),
        "text",
    )


def _find_cross_label_tile_pairs(
    split_members: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
    scratch: Scratch,
) -> DataFrame | None:
    """Return the tile pairs that may link different labels, or None if no member qualifies."""
    split_members = scratch.stage(
        split_members.withColumn("member", F.monotonically_increasing_id())
    )
    candidates = scratch.stage(
        _filter_linkable_members(split_members, similarity, scratch)
    )
    if candidates.isEmpty():
        return None
    # Keep each component contiguous so its tiles have a single label; singletons sort by set size.
    min_sizes = candidates.groupBy("block", "label").agg(
        F.min("n_shingles").alias("crowd_size")
    )
    with_min_sizes = scratch.stage(
        join_skewed(candidates, min_sizes, ["block", "label"])
    )
    sort_cols = ["crowd_size", "label", "n_shingles", "member"]
    with_running_weight = add_window_measures(
        with_min_sizes, ["block"], sort_cols, load=total(F.col("weight"))
    )
    tiled = scratch.stage(
        with_running_weight.withColumn(
            "tile", F.expr(f"(load - weight) DIV {tile_shingles}")
        )
    )

    pairs = _tile_pairs(tiled, similarity.percent, scratch)
    pair_sides = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tile_texts = tiled.join(split_members.select("member", "text"), "member")
    return join_skewed(
        pair_sides,
        tile_texts.select("block", "tile", "label", "text"),
        ["block", "tile"],
    )


def _filter_linkable_members(
    split_members: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Keep members with enough ``reach``: shingles shared with another label in their block."""

    def extract_shingles(members: pa.RecordBatch) -> Columns:
        passthrough = {name: members[name] for name in member_cols}
        return passthrough | {"shingles": similarity.shingles(members["text"])}

    member_cols = ["block", "label", "member", "weight"]
    has_multiple_labels = (F.min("label") < F.max("label")).alias("is_mixed")
    mixed_blocks = (
        split_members.groupBy("block")
        .agg(has_multiple_labels)
        .filter("is_mixed")
        .select("block")
    )
    candidates = join_skewed(
        split_members.select(*member_cols, "text"), mixed_blocks, "block", "left_semi"
    )
    schema = (
        ", ".join(f"{name} bigint" for name in member_cols) + ", shingles array<bigint>"
    )
    shingle_sets = scratch.stage(map_slices(candidates, extract_shingles, schema))
    with_sizes = shingle_sets.withColumn(
        "n_shingles", F.size("shingles").cast("bigint")
    )
    member_shingles = with_sizes.select(
        *member_cols, "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        member_shingles.groupBy("block", "shingle")
        .agg(has_multiple_labels)
        .filter("is_mixed")
        .drop("is_mixed")
    )
    overlaps = join_skewed(
        member_shingles, shared_shingles, ["shingle", "block"], "left_semi"
    )
    overlap_counts = overlaps.groupBy(*member_cols, "n_shingles").agg(
        F.count("*").alias("reach")
    )
    return overlap_counts.filter(
        100 * F.col("reach") >= similarity.percent * F.col("n_shingles")
    )


def _tile_pairs(tiled: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Traverse each block's tile tree top-down, pruning node pairs that cannot be linked."""
    max_tile = tiled.agg(F.max("tile")).first()[0]
    zero = F.lit(0).cast("bigint")
    pairs = tiled.select("block", zero.alias("left"), zero.alias("right")).distinct()
    node_stats = F.struct(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.max("reach").alias("reach"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("sole_label"),
    )
    left = F.col("left_node")
    right = F.col("right_node")
    labels_differ = F.coalesce(left.sole_label != right.sole_label, F.lit(True))
    may_link = labels_differ & may_match(
        F.least(left.reach, right.reach), left, right, percent
    )

    for shift in reversed(range(0, max(max_tile.bit_length(), 1), _FAN_OUT_BITS)):
        child_id = F.shiftright("tile", shift).alias("child")
        nodes = tiled.groupBy("block", child_id).agg(node_stats.alias("node"))
        for side in ("left", "right"):
            children = nodes.withColumn(side, F.shiftright("child", _FAN_OUT_BITS))
            pairs = join_skewed(pairs, children, ["block", side]).drop(side)
            pairs = pairs.withColumnsRenamed({"child": side, "node": f"{side}_node"})
        candidate_pairs = pairs.filter((F.col("left") <= F.col("right")) & may_link)
        pairs = scratch.stage(candidate_pairs.select("block", "left", "right"))
    return pairs


def _compare_tile_pairs(
    tiles: DataFrame,
    similarity: Similarity,
    compare: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each pair of ``left`` and ``right`` tiles within a ``block``."""
    pair_key = ["block", "left", "right"]
    column_names = StructType.fromDDL(schema).names

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            keys = zip(*(batch[name].to_pylist() for name in pair_key))
            members = map(
                Member, batch["label"].to_pylist(), similarity.shingles(batch["text"])
            )
            yield from zip(keys, batch["tile"].to_pylist(), members)

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, left, right), rows in groupby(iter_members(batches), itemgetter(0)):
            members_by_tile = {left: [], right: []}
            for _, tile, member in rows:
                members_by_tile[tile].append(member)
            right_members = None if left == right else members_by_tile[right]
            yield from compare(members_by_tile[left], right_members, similarity.percent)

    def iter_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        links = iter_links(batches)
        while chunk := list(islice(links, _LINKS_PER_BATCH)):
            yield dict(zip(column_names, map(list, zip(*chunk))))

    partitioned = tiles.repartition(*pair_key).sortWithinPartitions(*pair_key)
    return map_batches(partitioned, iter_link_batches, schema)
