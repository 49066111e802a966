"""Connected components of near duplicates, whose edges are usually far fewer than the documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerdock.llm.arrays import label_components
from ledgerdock.operators.components import component_roots
from ledgerdock.sources.storage import materialize

# A task runs union-find on about this many edges at a time, which takes roughly one second and 100 MB.
EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Reduce each partition to star graphs with union-find, then run ``component_roots``. The result reads ``folder``."""
    edges = materialize(edges.select("high", "low"), f"{folder}/found")
    return component_roots(
        edges.mapInArrow(_contract_partition, "high bigint, low bigint"), folder
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack(batch.columns))
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_TASK:
            yield _union_find_edges(np.concatenate(buffer, axis=1))
            buffer, edge_count = [], 0
    if buffer:
        yield _union_find_edges(np.concatenate(buffer, axis=1))


def _union_find_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(len(nodes), *node_indices.reshape(endpoints.shape))]
    return pa.record_batch({"high": nodes[roots < nodes], "low": roots[roots < nodes]})
