"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefilter: most documents have too many unique shingles to match any other. A third of the
   shingles is enough to prove this, and only the remaining candidates are processed further.
2. Identical sets are deduplicated. Each is reduced to its shared shingles, rarest first, and sets
   with the same profile merge into one *node*, so templated texts cost no more than exact duplicates.
3. Similar nodes are grouped into *tiles* of bounded size. A node probes only the tiles that have a
   candidate after prefix filtering, using a :class:`~floorstream.llm.set_index.SetIndex`.
   This distributes a large group of near-duplicates across many tiles and tasks.
4. Tasks emit link counts and a spanning forest rather than all pairs. Connected components are
   computed from the forest.

Counting links among distinct near-duplicates requires pairwise comparisons. Deduplication doesn't
need the counts, so it first links each such *cluster* (the ``crowd`` column) to its centre, and then
skips comparisons within the cluster.

A shingle is represented by a 64-bit hash, and a whole set by a 128-bit hash.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from floorstream.distributed.components import with_connected_components
from floorstream.distributed.lookups import join_lookup, with_group_aggregates
from floorstream.distributed.sequences import scan, sum_before
from floorstream.functions import ColumnOrName, struct_of
from floorstream.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    sorted_distinct,
)
from floorstream.llm.selection import apply_dedup_decisions, text_hash
from floorstream.llm.set_index import SetIndex, is_similar
from floorstream.llm.texts import apply_blockwise, select_ids_and_texts
from floorstream.llm.words import split_on_whitespace
from floorstream.storage.scratch import Workspace, materialize

# Maximum shingles per tile, exceeded by at most one node. Also the approximate probe load per index.
TILE_SHINGLES = 1 << 19
# Fixed cost per node, measured in shingles.
_NODE_OVERHEAD_SHINGLES = 256
# Minimum number of nodes indexed under the same shingle to form a cluster.
CROWD_NODES = 1_000
_NO_CLUSTER = -1
# Upper bound of the lowest third of the signed 64-bit hash range.
_PREFILTER_HASH_BOUND = -(2**63) // 3


def find_near_duplicates(
    documents: DataFrame, percent: int = 75, shingle_size: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if their sets of :func:`shingles` have a Jaccard similarity of at least
    ``percent``. ``n_links`` counts the other rows linked to a row, including duplicate texts and
    duplicate rows. ``component_id`` is the smallest id in the connected component, with nulls
    sorted last. A text that is null or has no words has no links, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_dedup_decisions(
        documents, percent, shingle_size, count_links=True
    ).drop("text_hash", "kept")


def drop_near_duplicates(
    documents: DataFrame, percent: int = 75, shingle_size: int = 5
) -> DataFrame:
    """Keep one unchanged copy of the row with the smallest id in each connected component."""
    return apply_dedup_decisions(
        documents,
        _compute_dedup_decisions(documents, percent, shingle_size, count_links=False),
    )


def shingles(text: Column, shingle_size: int) -> Column:
    """Return the hashes of a text's distinct word n-grams of length ``shingle_size``.

    A shorter text yields one shingle of all its words. Words are split on ASCII whitespace, and
    A to Z are lowercased.
    """
    return apply_blockwise(
        partial(_shingle_sets, width=shingle_size), text, "array<bigint>"
    )


def _compute_dedup_decisions(
    documents: DataFrame, percent: int, shingle_size: int, count_links: bool
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("The similarity is a percentage above 0.")
    texts = select_ids_and_texts(documents, text_hash())
    shingle_hashes = shingles(col("text"), shingle_size).alias("shingles")
    with Workspace(documents.sparkSession, "jaccard-join") as workspace:
        isolated = workspace.table(
            _find_isolated_documents(texts.select("doc_id", shingle_hashes), percent)
        )
        # The isolated rows are narrow, so use a shuffle hash join to avoid sorting the texts.
        candidates = workspace.table(
            texts.join(isolated.hint("shuffle_hash"), "doc_id", "left_anti")
            .select("doc_id", "text_hash", shingle_hashes)
            .withColumns(
                {"size": _array_size("shingles"), "digest": _digest("shingles")}
            )
        )
        row_key = struct_of(
            unnamed=isnull("doc_id"), doc_id="doc_id", text_hash="text_hash"
        )
        sets = workspace.table(
            candidates.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                count("*").alias("copies"),
                F.min(row_key).alias("row"),
                _any_value("shingles"),
            )
            .withColumn("set", monotonically_increasing_id())
        )
        linked = _link_sets(sets, percent, count_links, workspace)
        components = with_group_aggregates(
            linked, ["component"], F.min("row").alias("first")
        )
        set_results = components.select("digest", "first", "n_links")
        canonical_key = coalesce("first", row_key)
        decisions = join_lookup(
            candidates.drop("shingles"), set_results, ["digest"], "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
            "text_hash",
            (canonical_key == row_key).alias("kept"),
        )
        isolated_decisions = isolated.select(
            "doc_id", "size", "doc_id", lit(0), lit(None), lit(True)
        )
        return materialize(decisions.union(isolated_decisions))


def _find_isolated_documents(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id`` and ``size`` for documents that provably share too few shingles to match."""
    sampled = (
        sets.select("doc_id", _array_size("shingles").alias("size"), "shingles")
        .select("doc_id", "size", explode_outer("shingles").alias("shingle"))
        .filter(col("shingle") < _PREFILTER_HASH_BOUND)
    )
    frequencies = sampled.groupBy("shingle").agg(
        count("*").alias("n"), _any_value("doc_id"), _any_value("size")
    )
    unshared = (
        frequencies.filter("n = 1")
        .groupBy("doc_id", "size")
        .agg(count("*").alias("unshared"))
    )
    isolated = unshared.filter(
        100 * (col("size") - col("unshared")) < percent * col("size")
    )
    # A null or duplicate id doesn't identify a single row, so those rows all remain candidates.
    unique_ids = sets.groupBy("doc_id").count().filter("count = 1")
    return isolated.join(unique_ids, "doc_id", "left_semi").select("doc_id", "size")


def _link_sets(
    sets: DataFrame, percent: int, count_links: bool, workspace: Workspace
) -> DataFrame:
    """Return each set's ``digest``, ``row``, ``component`` and per-document ``n_links``."""
    profiles = workspace.table(_build_set_profiles(sets, percent, workspace))
    distinct_profiles = profiles.groupBy("minhash", "profile", "size", "n_shared").agg(
        F.min("set").alias("number"),
        F.sum("copies").alias("weight"),
        _any_value("shared"),
    )
    nodes = workspace.table(distinct_profiles.withColumn("crowd", lit(_NO_CLUSTER)))
    tile_assignments = _assign_tiles(
        nodes if count_links else _with_clusters(nodes, percent), percent
    )
    nodes = workspace.table(nodes.drop("crowd").join(tile_assignments, "number"))
    matches = workspace.table(
        _probe_tiles(nodes, workspace.table(_route_probes(nodes, percent)), percent)
    )
    cluster_edges = nodes.filter(col("crowd") != _NO_CLUSTER).select(
        "number", lit(0), "crowd"
    )
    matches = matches.union(cluster_edges)
    link_counts = matches.groupBy("number").agg(F.sum("links").alias("links"))
    is_cohesive = _is_cohesive(percent)
    connected = (
        _with_components(nodes, matches.filter(isnotnull("other")))
        .join(link_counts, "number", "left")
        .filter(is_cohesive | isnotnull("links"))
        .select(
            "profile",
            "component",
            "links",
            when(is_cohesive, col("weight")).alias("alike"),
        )
    )
    linked = join_lookup(profiles.select("set", "profile"), connected, ["profile"])
    return sets.join(linked, "set", "left").select(
        "digest",
        "row",
        coalesce("component", "set").alias("component"),
        (zeroifnull("links") + coalesce("alike", "copies") - 1).alias("n_links"),
    )


def _build_set_profiles(
    sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return sets that share enough shingles to match, listing those in ``shared``, rarest first."""
    postings = sets.select("set", explode("shingles").alias("shingle"))
    frequencies = workspace.table(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))
    # Both inputs come directly from a shuffle, so Spark splits partitions skewed by common shingles.
    return (
        postings.join(frequencies, "shingle")
        .groupBy("set")
        .agg(by_frequency["shingle"].alias("shared"), count("*").alias("n_shared"))
        .join(sets.select("set", "size", "copies"), "set")
        .filter(100 * col("n_shared") >= percent * col("size"))
        .withColumns(
            {"profile": _digest("size", "shared"), "minhash": array_min("shared")}
        )
    )


def _with_clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """Set ``crowd`` for nodes linked to a cluster's centre, which is its most representative node."""
    indexed = _index_prefixes(_probe_prefixes(nodes, percent), percent)
    centre_id = max_by("number", struct(col("remaining") / col("size"), "number"))
    shingle_stats = indexed.groupBy("shingle").agg(
        count("*").alias("nodes"), centre_id.alias("other")
    )
    centres = materialize(shingle_stats.filter(col("nodes") >= CROWD_NODES))
    if centres.isEmpty():
        return nodes
    candidates = (
        join_lookup(indexed, centres, ["shingle"]).select("number", "other").distinct()
    )
    node_lookup = nodes.select(
        col("number").alias("other"), struct("*").alias("centre")
    )
    overlap = _array_size(array_intersect("shared", "centre.shared"))
    edges = materialize(
        join_lookup(
            nodes.join(candidates, "number"),
            node_lookup.join(centres, "other", "semi"),
            ["other"],
        )
        .filter(col("number") != col("other"))
        .filter(is_similar(overlap, col("size"), col("centre.size"), percent))
        .select("number", "other")
    )
    members = edges.select(
        explode(F.array("number", "other")).alias("number")
    ).distinct()
    clustered = nodes.join(_with_components(members, edges), "number", "left")
    return clustered.withColumn("crowd", coalesce("component", "crowd")).drop(
        "component"
    )


def _assign_tiles(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign each node to a tile, returning its ``number``, ``crowd`` and ``tile``.

    Similar sets usually have the same MinHash. A probe can only match cohesive nodes, so the other
    nodes go into separate tiles that are never indexed.
    """
    sort_keys = [_is_cohesive(percent), "crowd", "minhash", "size", "number"]
    running_costs = scan(
        nodes.drop("shared"), [], sort_keys, before=sum_before(_node_cost())
    )
    return running_costs.select(
        "number", "crowd", floor(col("before") / TILE_SHINGLES).alias("tile")
    )


def _route_probes(nodes: DataFrame, percent: int) -> DataFrame:
    """For each node, return the ``target`` tiles that may contain an earlier matching node.

    Nodes are ordered by size, tile and number. Prefixes are joined to clusters before tiles, so a
    node skips its own cluster without being joined to each of that cluster's tiles.
    """
    size = col("size")
    min_size = col("smallest")
    prefixes = _probe_prefixes(nodes, percent)
    tile_index = (
        _index_prefixes(prefixes, percent)
        .groupBy("shingle", col("crowd").alias("met"), col("tile").alias("target"))
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    cluster_index = tile_index.groupBy("shingle", "met").agg(
        F.min("smallest").alias("least")
    )
    return (
        prefixes.join(cluster_index, "shingle")
        .filter((col("met") != col("crowd")) | (col("met") == _NO_CLUSTER))
        .filter(is_similar(col("remaining"), size, col("least"), percent))
        .join(tile_index, ["shingle", "met"])
        .filter((min_size < size) | (min_size == size) & (col("target") <= col("tile")))
        .filter(100 * col("largest") >= percent * size)
        .filter(is_similar(col("remaining"), size, min_size, percent))
        .select("number", "n_shared", "target")
        .distinct()
    )


def _probe_prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """Return probe prefixes: shingles with enough ``remaining`` to be the first shared with a match."""
    exploded = nodes.select(
        "*", posexplode("shared").alias("position", "shingle")
    ).drop("shared")
    postings = exploded.withColumn("remaining", col("n_shared") - col("position"))
    return postings.filter(100 * col("remaining") >= percent * col("size"))


def _index_prefixes(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return index prefixes, which can be shorter because probing nodes are at least as large."""
    return prefixes.filter(
        is_similar(col("remaining"), col("size"), col("size"), percent)
    )


def _is_cohesive(percent: int) -> Column:
    """Check whether a node's sets match each other. They overlap in exactly its shared shingles."""
    return is_similar(col("n_shared"), col("size"), col("size"), percent)


def _with_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each node's connected ``component``, using pairs of ``number`` and ``other`` as edges."""
    edges = pairs.select(struct_of(number="number"), struct_of(number="other")).toDF(
        "a", "b"
    )
    connected = with_connected_components(
        nodes.withColumn("node", struct("number")), edges
    )
    return connected.withColumn("component", col("component.number")).drop("node")


def _probe_tiles(nodes: DataFrame, routes: DataFrame, percent: int) -> DataFrame:
    """Probe the target tiles. A tile with many probes is indexed once for each ``part`` of them."""
    part_counts = routes.groupBy("target").agg(
        ceil(F.sum(_node_cost()) / TILE_SHINGLES).alias("parts")
    )
    part_id = explode(sequence(lit(0), col("parts") - 1))
    indexed = nodes.join(part_counts, col("tile") == col("target")).withColumn(
        "part", part_id
    )
    probes = (
        join_lookup(routes.select("number", "target"), part_counts, ["target"])
        .join(nodes, "number")
        .withColumns({"part": pmod(xxhash64("number"), "parts"), "is_probe": lit(True)})
    )

    def probe_group(rows: pa.Table) -> pa.Table:
        is_probe = rows["is_probe"].is_valid()
        return _probe_tile(
            rows.filter(pc.invert(is_probe)), rows.filter(is_probe), percent
        )

    groups = indexed.unionByName(probes, allowMissingColumns=True).groupBy(
        "target", "part"
    )
    return groups.applyInArrow(probe_group, "number bigint, links bigint, other bigint")


def _probe_tile(tile: pa.Table, probes: pa.Table, percent: int) -> pa.Table:
    """Probe one tile, returning partial ``links`` counts and edges from ``number`` to ``other``."""
    # Among sets with the same MinHash, the one with the most shared shingles is the best pivot.
    probes = probes.append_column("length", pc.list_value_length(probes["shared"]))
    probes = probes.sort_by([("minhash", "ascending"), ("length", "descending")])
    node_columns = ("number", "size", "tile", "weight")
    node_ids, sizes, tile_ids, weights = (
        tile[name].to_numpy() for name in node_columns
    )
    index = SetIndex(sizes, *_flatten_lists(tile["shared"]), percent)
    tokens, offsets = _flatten_lists(probes["shared"])
    results = index.answers(
        zip(probes["size"].to_pylist(), np.split(tokens, offsets[1:-1]))
    )

    rows = []
    link_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for probe, similar in zip(probes.select(node_columns).to_pylist(), results):
        is_same_tile = tile_ids[0] == probe["tile"]
        tiebreak = (
            node_ids[similar] < probe["number"]
            if is_same_tile
            else tile_ids[0] < probe["tile"]
        )
        matches = similar[(sizes[similar] < probe["size"]) | tiebreak]
        if len(matches):
            link_counts[matches] += probe["weight"]
            roots = sorted_distinct(components[matches])
            components[np.isin(components, roots)] = roots[0]
            rows.append({"number": probe["number"], "links": weights[matches].sum()})
            rows += [
                {"number": probe["number"], "other": other} for other in node_ids[roots]
            ]
    rows += [
        {"number": node_ids[i], "links": link_counts[i]}
        for i in np.flatnonzero(link_counts)
    ]
    schema = pa.schema(dict.fromkeys(["number", "links", "other"], pa.int64()))
    return pa.Table.from_pylist(rows, schema)


def _shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    words = split_on_whitespace(texts)
    text_indices = parent_indices(words.offsets)
    positions = np.arange(len(words.hashes))
    words_left = words.offsets[1:][text_indices] - positions
    padded, hashes = np.pad(words.hashes.view(np.uint64), (0, width)), np.zeros_like(
        positions, "u8"
    )
    for shift in range(width):
        next_hashes = mix64(hashes + padded[shift : shift + len(positions)])
        np.copyto(hashes, next_hashes, where=words_left > shift)
    starts_shingle = (words_left >= width) | (positions == words.offsets[text_indices])
    hashes, offsets = hashes[starts_shingle].view(np.int64), lengths_to_offsets(
        starts_shingle
    )
    sets = [
        sorted_distinct(hashes[start:stop])
        for start, stop in pairwise(offsets[words.offsets])
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _digest(*columns: str) -> Column:
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def _array_size(array: ColumnOrName) -> Column:
    return F.size(array).cast("bigint")


def _any_value(column: str) -> Column:
    return F.max(column).alias(column)


def _node_cost() -> Column:
    return col("n_shared") + _NODE_OVERHEAD_SHINGLES
