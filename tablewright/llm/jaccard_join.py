"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

1. ``shingles.build_ordered_sets`` sorts each set rarest first and assigns it a family of likely near duplicates.
2. Each family's most representative set becomes its leader. The others are delta-encoded against it and stored
   in parts of bounded size. Sets similar to the leader form a connected group, which has an odd id;
   the rest form a residual group. A large residual group is split into new families, based on how its
   sets differ from the leader.
3. An inverted index of groups is built from the prefixes of all sets and probed with block skipping.
4. For each candidate pair of groups, the leaders are intersected. If that is inconclusive for the
   groups as a whole, the members' overlaps are derived from the leaders' overlap.

Families are only an optimization: every similar pair ends up connected, however the sets are assigned.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.functions.expressions import column
from tablewright.llm.components import connected_components, spanning_edges
from tablewright.llm.frames import store_and_release, text_or_empty, unused_name
from tablewright.llm.set_relations import (
    Relatives,
    derive_overlaps,
    is_similar,
    similarity_margin,
    prefix_length,
    probe_posting_list,
)
from tablewright.llm.shingles import build_ordered_sets
from tablewright.plans.storage import materialize

PART_SETS = 256
TOKENS_PER_PART = 1 << 18
# Residual groups with more than LOOSE_PARTS parts are regrouped. Any left after the last round are compared part by part.
LOOSE_PARTS = 8
MAX_REGROUP_ROUNDS = 3
# Sets share a subcluster if this many of their first changes, in hash order, are equal.
SUBCLUSTER_CHANGES = 3
LEADER_SORT_COLUMNS = ("own", "doc", "row")
LIST_ENTRIES = 1024
ROWS_PER_BATCH = 10_000
PART_SCHEMA = """
    group long, part long, reach long, leader struct<doc: long, size: long, tokens: binary>,
    members array<struct<doc: long, row: long, size: long, copies: long, changes: binary>>,
    entries array<struct<token: long, size: long, position: long>>
"""


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. No link is missed, but duplicates are never expanded into pairs. Shingles are compared by 64-bit hash.

    A text with fewer words is a single shingle. A null, empty or blank text has no shingles and no links.
    Rows that share an id are treated as one node, and all are returned. A row with a null id has no links
    and a null component.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. Identical sets are deduplicated
    before comparison, but near duplicates, which otherwise only need to be connected, must be compared pairwise.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        column(key).cast("long").alias("doc"), text_or_empty(text).alias("text")
    )
    sets = store_and_release(
        build_ordered_sets(texts, words, threshold).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    valid_sets = sets.dropna(subset=["doc", "family"])
    parts = _group_sets(valid_sets.withColumn("copies", F.lit(1)), exact_threshold)

    member_edges = parts.where(_is_connected("group")).select(
        F.col("leader.doc").alias("a"), F.explode("members.doc")
    )
    verified_edges = _verify_candidates(
        parts, _candidates(parts, exact_threshold), exact_threshold
    )
    components = connected_components(verified_edges.union(member_edges))
    labelled = sets.join(components, F.col("doc") == F.col("node"), "left")
    output_exprs = [
        "doc AS doc_id",
        "size AS n_shingles",
        "coalesce(component, doc) AS component_id",
    ]
    if count_links:
        labelled = labelled.join(
            _count_links(valid_sets, exact_threshold), "row", "left"
        )
        output_exprs.append("coalesce(n_links, 0) AS n_links")
    return labelled.selectExpr(*output_exprs)


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, choosing the smallest id. All rows with a null id are kept."""
    min_id_col = unused_name(docs, "_first")
    components = jaccard_join(docs, words, threshold, key, text)
    min_ids = components.where("doc_id = component_id").select(
        F.col("doc_id").alias(min_id_col)
    )
    deduplicated = docs.join(
        min_ids.hint("merge"), column(key) == F.col(min_id_col), "left_semi"
    ).dropDuplicates([key])
    return deduplicated.union(docs.where(column(key).isNull()))


def _is_connected(group: str) -> Column:
    return F.col(group) % 2 == 1


def _unpack_tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _pairs_to_batches(
    pairs: Iterable[tuple[int, int]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(np.array(chunk, np.int64).T), names)
        for chunk in batched(pairs, ROWS_PER_BATCH)
    )


def _group_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build and store the parts from ``_build_group_parts``, regrouping the sets of large residual groups.

    The parts of a residual group are compared pairwise, so the group should neither contain a second cluster
    of duplicates nor be spread sparsely across all the parts of a large family.
    """
    final_parts = []
    parts = store_and_release(_build_group_parts(sets, threshold))
    for _ in range(MAX_REGROUP_ROUNDS):
        residual_counts = parts.where(~_is_connected("group")).groupBy("group").count()
        large_groups = materialize(
            residual_counts.where(F.col("count") > LOOSE_PARTS).select("group")
        )
        if large_groups.isEmpty():
            break
        final_parts.append(parts.join(large_groups, "group", "left_anti"))
        new_families = materialize(
            _split_loose_groups(parts.join(large_groups, "group", "left_semi"))
        )
        parts = store_and_release(
            _build_group_parts(sets.drop("family").join(new_families, "row"), threshold)
        )
    return reduce(DataFrame.union, final_parts, parts)


def _split_loose_groups(residual_parts: DataFrame) -> DataFrame:
    """Assign each member ``row`` a new ``family``: one per subcluster that fills a part, one per group for the rest."""
    first_changes = F.substring(
        "changes", 1, SUBCLUSTER_CHANGES * np.dtype(np.int64).itemsize
    )
    members = residual_parts.select("group", F.inline("members"))
    members = members.select(
        "group", "row", F.xxhash64("group", first_changes).alias("kin")
    )
    large_subclusters = materialize(
        members.groupBy("kin").count().where(F.col("count") >= PART_SETS)
    )
    family_key = F.when(F.col("count").isNull(), F.col("group")).otherwise(F.col("kin"))
    family = F.shiftleft(F.shiftrightunsigned(F.xxhash64(family_key), 2), 1)
    return members.join(large_subclusters, "kin", "left").select(
        "row", family.alias("family")
    )


def _build_group_parts(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Delta-encode the sets against their family's leader, returning rows of ``PART_SCHEMA``.

    A large family is hash-partitioned into parts that share a leader, whose ``copies`` count in the first part only.
    A part's ``reach`` bounds what any member can add to a pair's ``similarity_margin`` beyond the leaders' overlap.
    """
    schema = to_arrow_schema(StructType.fromDDL(PART_SCHEMA))

    def encode_part(key: tuple, part_sets: pa.Table) -> pa.Table:
        rows = part_sets.sort_by(
            [(name, "ascending") for name in LEADER_SORT_COLUMNS]
        ).to_pylist()
        leader_tokens = np.sort(_unpack_tokens(rows[0]["tokens"]))
        members = ([], [])
        entries = ({}, {})
        margin_bounds = [], []
        for row in rows:
            tokens = _unpack_tokens(row["tokens"])
            size = row["size"]
            changes = np.setxor1d(tokens, leader_tokens, assume_unique=True)
            overlap = (len(tokens) + len(leader_tokens) - len(changes)) // 2
            is_linked = row is rows[0] or is_similar(
                overlap, size, rows[0]["size"], threshold
            )
            copies = 0 if row is rows[0] and key[1].as_py() else row["copies"]
            members[is_linked].append(
                (row["doc"], row["row"], size, copies, changes.tobytes())
            )
            margin_bounds[is_linked].append(
                similarity_margin(len(tokens) - overlap, size, threshold)
            )
            min_positions = entries[is_linked]
            for position, token in zip(
                range(row["own"], prefix_length(size, threshold)), tokens.tolist()
            ):
                min_positions[token, size] = min(
                    position, min_positions.get((token, size), position)
                )
        groups = [
            {
                "group": key[0].as_py() + is_linked,
                "part": key[1].as_py(),
                "reach": max(margin_bounds[is_linked]),
                "leader": (rows[0]["doc"], rows[0]["size"], leader_tokens.tobytes()),
                "members": members[is_linked],
                "entries": [
                    (*entry, position) for entry, position in entries[is_linked].items()
                ],
            }
            for is_linked in (0, 1)
            if members[is_linked]
        ]
        return pa.Table.from_pylist(groups, schema)

    n_parts = F.ceil(
        F.greatest(
            F.count("*") / PART_SETS,
            F.sum(F.col("size") - F.col("own")) / TOKENS_PER_PART,
        )
    )
    families = sets.groupBy("family").agg(
        F.min(F.struct(*LEADER_SORT_COLUMNS))["row"].alias("first"),
        n_parts.alias("parts"),
    )
    hashed_part = F.array(F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))))
    part_ids = F.when(
        F.col("row") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(hashed_part)
    large_families = materialize(families.where("parts > 1"))
    partitioned = sets.join(large_families, "family", "left").withColumn(
        "part", F.explode(part_ids)
    )
    return partitioned.groupBy("family", "part").applyInArrow(encode_part, PART_SCHEMA)


def _candidates(parts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate group pairs (``left`` <= ``right``) that the inverted index cannot rule out.

    Long posting lists are split into slices, and each pair of slices is probed as a separate tile.
    """

    def probe_tiles(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for (_, low, high), tile in groupby(rows, itemgetter(0, 1, 2)):
            slices = {
                slice_id: [row[4:] for row in entries]
                for slice_id, entries in groupby(tile, itemgetter(3))
            }
            yield from probe_posting_list(
                slices.get(low, []), slices.get(high, []), threshold
            )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(values.to_numpy().tolist() for values in batch.columns))
            for batch in batches
        )
        pairs = chain.from_iterable(
            map(set, batched(probe_tiles(rows), 50 * ROWS_PER_BATCH))
        )
        return _pairs_to_batches(pairs, ["left", "right"])

    postings = parts.select("group", F.inline("entries"))
    entries = postings.groupBy("token", "size", "group").agg(
        F.min("position").alias("position")
    )
    # A posting list that contains only a single connected group cannot produce new links.
    can_link = (F.min("group") != F.max("group")) | ~F.bool_and(_is_connected("group"))
    list_stats = entries.groupBy("token").agg(
        F.ceil(F.count("*") / LIST_ENTRIES).alias("slices"), can_link.alias("matters")
    )
    sliced = entries.join(materialize(list_stats.where("matters")), "token").select(
        "*",
        F.pmod(F.xxhash64("group", "size"), "slices").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"),
    )
    tile_key = (
        "token",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    )
    tiles = sliced.select(*tile_key, "own", "size", "position", "group")
    sorted_tiles = tiles.repartition("token", "low", "high").sortWithinPartitions(
        *tiles.columns
    )
    pairs = sorted_tiles.mapInArrow(probe_partition, "left long, right long")
    return pairs.where(
        (F.col("left") != F.col("right")) | ~_is_connected("left")
    ).distinct()


def _verify_candidates(
    parts: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar sets in the candidate groups.

    Two connected groups with similar leaders need no further comparison, regardless of size. Pairs whose leader
    overlap is too small even after adding their ``reach`` are pruned. The remaining pairs are compared part by part.
    """

    def compare_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare_pair(leader: dict, other: dict) -> tuple[int, bool]:
            overlap = len(
                np.intersect1d(
                    _unpack_tokens(leader["tokens"]),
                    _unpack_tokens(other["tokens"]),
                    assume_unique=True,
                )
            )
            return overlap, is_similar(
                overlap, leader["size"], other["size"], threshold
            )

        for batch in filter(len, batches):
            overlaps, similar = map(
                pa.array,
                zip(
                    *(
                        compare_pair(row["one"], row["other"])
                        for row in _iter_rows([batch])
                    )
                ),
            )
            pairs = batch.drop_columns(["one", "other"])
            yield pairs.append_column("overlap", overlaps).append_column(
                "similar", similar
            )

    def find_edges(part: dict, other: dict) -> Iterator[tuple[int, int]]:
        rows, columns = np.nonzero(_match_members(part, other, threshold))
        return zip(
            *spanning_edges(
                _get_member_values(part, "doc")[rows],
                _get_member_values(other, "doc")[columns],
            )
        )

    def compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pairs_to_batches(
            chain.from_iterable(
                find_edges(row["one"], row["other"]) for row in _iter_rows(batches)
            ),
            ["a", "b"],
        )

    both_groups = F.explode(F.array("group", F.col("group") - 1))
    leaders = parts.where(_is_connected("group") & (F.col("part") == 0)).select(
        both_groups, "leader"
    )
    leader_pairs = _join_pair_values(candidates, leaders).selectExpr(
        "left", "right", "one.doc AS a", "other.doc AS b", "one", "other"
    )
    schema = "left long, right long, a long, b long, overlap long, similar boolean"
    comparisons = materialize(leader_pairs.mapInArrow(compare_leaders, schema))
    unmerged = comparisons.where(
        ~(F.col("similar") & _is_connected("left") & _is_connected("right"))
    )
    with_bounds = _join_pair_values(unmerged, parts.groupBy("group").max("reach"))
    unresolved = with_bounds.where(
        similarity_margin(F.col("overlap"), 0, threshold)
        + F.col("one")
        + F.col("other")
        >= 0
    )
    edges = _tiles(parts, unresolved.select("left", "right")).mapInArrow(
        compare_parts, "a long, b long"
    )
    return edges.union(comparisons.where("similar").select("a", "b"))


def _count_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``n_links`` for each ``row``. Identical sets are deduplicated, and tiles emit counts instead of pairs."""

    def count_tile_matches(
        one: dict, other: dict, diagonal: bool
    ) -> Iterator[tuple[int, int]]:
        similar = _match_members(one, other, threshold)
        sides = [(one, other, similar)]
        if diagonal:
            # Every set matches itself, even though the computed overlap excludes the shingles unique to it.
            np.fill_diagonal(similar, True)
        else:
            sides.append((other, one, similar.T))
        for source, target, matrix in sides:
            match_counts = matrix @ _get_member_values(target, "copies")
            mask = (match_counts > 0) & (_get_member_values(source, "copies") > 0)
            yield from zip(_get_member_values(source, "doc")[mask], match_counts[mask])

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pairs_to_batches(
            chain.from_iterable(
                count_tile_matches(**tile) for tile in _iter_rows(batches)
            ),
            ["row", "reached"],
        )

    content_key = F.when(F.col("own") == 0, F.sha2("tokens", 256)).otherwise(
        F.col("row").cast("string")
    )
    membership = materialize(sets.select("row", content_key.alias("content")))
    distinct_sets = materialize(
        membership.groupBy("content").agg(
            F.min("row").alias("row"), F.count("*").alias("copies")
        )
    )
    parts = _group_sets(
        sets.withColumn("doc", F.col("row")).join(distinct_sets, "row"), threshold
    )

    pairs = (
        _candidates(parts, threshold).union(parts.select("group", "group")).distinct()
    )
    partial_counts = _tiles(parts, pairs).mapInArrow(
        count_matches, "row long, reached long"
    )
    totals = partial_counts.groupBy("row").agg((F.sum("reached") - 1).alias("n_links"))
    return membership.join(
        distinct_sets.join(totals, "row").select("content", "n_links"), "content"
    ).drop("content")


def _join_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a key-value table on ``left`` and on ``right``, adding the values as ``one`` and ``other``."""
    return pairs.join(lookup.toDF("left", "one"), "left").join(
        lookup.toDF("right", "other"), "right"
    )


def _tiles(parts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand group pairs into unique part pairs (``one``, ``other``). ``diagonal`` flags a part paired with itself."""
    part_key = F.struct("group", "part")
    tiles = _join_pair_values(pairs, parts.select("group", part_key))
    tiles = (
        tiles.where("left != right OR one <= other")
        .select("one", "other")
        .toDF("left", "right")
    )
    part_pairs = _join_pair_values(
        tiles, parts.select(part_key, F.struct("leader", "members"))
    )
    return part_pairs.selectExpr("one", "other", "left = right AS diagonal")


def _get_member_values(part: dict, field: str) -> np.ndarray:
    return np.array([member[field] for member in part["members"]])


def _match_members(first: dict, other: dict, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of which members of ``first`` (rows) are similar to those of ``other`` (columns)."""
    left, right = (
        Relatives.of(
            _unpack_tokens(part["leader"]["tokens"]),
            [_unpack_tokens(member["changes"]) for member in part["members"]],
        )
        for part in (first, other)
    )
    sizes = _get_member_values(first, "size")
    other_sizes = _get_member_values(other, "size")
    return is_similar(
        derive_overlaps(left, right), sizes[:, None], other_sizes, threshold
    )
