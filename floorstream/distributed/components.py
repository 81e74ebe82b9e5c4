"""Connected components by iterative graph contraction.

Edges are sorted and split into blocks of bounded size, and each block contracts its local
components. A node that appears in several blocks links their components, and those links form the
much smaller graph for the next pass. Neither a component nor a floor has to fit in a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, first, row_number
from pyspark.sql.types import StructType

from floorstream.storage.scratch import materialize

BLOCK_EDGES = 500_000


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of the connected component containing ``node``.

    ``edges`` has endpoints ``a`` and ``b``. A node is a flat struct without nulls. Put location or
    time first in the struct: the closer neighbours are in sort order, the fewer passes are needed.
    """
    labelled = nodes.join(
        _compute_components(materialize(edges.select("a", "b"))), "node", "left"
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _compute_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge."""
    node_type = edges.schema["a"].dataType.toNullable()
    contract = partial(_contract_blocks, block_edges=BLOCK_EDGES, seed=depth)
    output_schema = StructType().add("node", node_type).add("root", node_type)
    if edges.count() <= BLOCK_EDGES:
        last_block = edges.coalesce(1).mapInArrow(contract, output_schema)
        return materialize(last_block.withColumnRenamed("root", "component"))
    # A total order on the edges keeps block boundaries deterministic across task retries.
    sorted_edges = edges.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    block_roots = sorted_edges.mapInArrow(contract, output_schema)
    # Each node has one row per block here, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy("root")
    roots = materialize(
        block_roots.withColumns(
            {
                "component": first("root").over(node_window),
                "place": row_number().over(node_window),
            }
        )
    )
    labels = roots.where("place = 1").select("node", "component")
    cross_block_edges = roots.where("root != component").selectExpr(
        "root AS a", "component AS b"
    )
    merged = _compute_components(
        materialize(cross_block_edges.distinct()), depth + 1
    ).toDF("component", "merged")
    relabelled = labels.join(merged, "component", "left")
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_edges: int, seed: int
) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), block_edges):
            block.append(batch.slice(start, block_edges))
            size += len(block[-1])
            if size >= block_edges:
                yield _contract_block(block, seed)
                block, size = [], 0
    if block:
        yield _contract_block(block, seed)


def _contract_block(block: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    """Map each node in a block to its root, the node in its component with the smallest hash.

    Reseeding the hash on each pass shrinks even poorly sorted chains by a constant fraction.
    """
    node_type = pa.struct([(field.name, field.type) for field in block[0]["a"].type])
    endpoints = pa.concat_arrays(
        [batch[side].cast(node_type) for side in "ab" for batch in block]
    )
    fields = pa.Table.from_struct_array(endpoints).to_pandas()
    codes = fields.groupby(list(fields.columns), sort=False).ngroup().to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    hashes = pd.util.hash_pandas_object(
        fields.iloc[first_indices], index=False
    ).to_numpy()
    hash_order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
    a, b = np.split(np.argsort(hash_order)[codes], 2)
    nodes = endpoints.take(first_indices[hash_order])
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(_min_component_labels(a, b, len(nodes)))}
    )


def _min_component_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node index in its connected component."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
