import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.operators.components import find_connected_components, merge_roots
from tests.support.rows import values


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_path_and_star_graphs_use_smallest_node_as_root(spark, setting, batch_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    path_nodes = random.Random(3).sample(range(40), 40)
    star_edges = [(199, node) for node in range(100, 150)]
    edges = [*itertools.pairwise(path_nodes), *star_edges, *star_edges, (500, 500)]
    components = find_connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert values(components, "node", "root") == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 150), 199]),
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_merge_roots_maps_each_node_to_smallest_connected_index(edges):
    expected = list(range(30))
    for src, dst in edges:
        min_root, max_root = sorted((expected[src], expected[dst]))
        expected = [min_root if label == max_root else label for label in expected]
    roots = np.arange(30)
    for batch in np.array_split(edges, 2):
        roots = merge_roots(roots, *batch.T)
    assert roots.tolist() == expected
