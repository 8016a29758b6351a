"""The revenue network's local runs, on small rows made up for the tests."""

import numpy as np
import pyarrow as pa

from farecast.operators import network


def test_runs_side_by_side_learn_as_one_alone():
    rows = np.tile([0.5, -1.0, 2.0], (300, 1))
    labels = np.full(300, 0.7)
    start = network.init_weights(3)
    alone, many = network.Runs(start, 1), network.Runs(start, 4)
    assert alone.learn(rows, labels).tolist() == [300]
    assert many.learn(np.tile(rows, (4, 1)), np.tile(labels, 4)).tolist() == [300] * 4
    np.testing.assert_allclose(many.flat, np.tile(alone.flat, (4, 1)), rtol=1e-9)
    assert network.Runs(start, 4).learn(rows[:10], labels[:10]).tolist() == [3, 3, 2, 2]


def test_blocks_hold_every_row():
    batches = [pa.RecordBatch.from_pydict({"x": [float(i), None], "y": [i, i + 0.5]}) for i in range(5)]
    found = list(network.blocks(iter(batches), 4))
    assert [len(y) for _, y in found] == [4, 4, 2]
    assert np.concatenate([y for _, y in found]).tolist() == [v for i in range(5) for v in (i, i + 0.5)]
    assert np.concatenate([x for x, _ in found]).ravel().tolist() == [v for i in range(5) for v in (i, 0)]


def test_packed_blocks_hold_every_row():
    rng = np.random.default_rng(3)
    rows, labels = rng.normal(size=(1000, 3)), rng.normal(size=1000)
    batches = [pa.RecordBatch.from_arrays([*map(pa.array, rows[i:i + 100].T), pa.array(labels[i:i + 100])], ["a", "b", "c", "y"]) for i in range(0, 1000, 100)]
    blocks = list(network.unpack(network.pack(iter(batches), 400)))
    assert [len(y) for _, y in blocks] == [400, 400, 200]
    assert np.array_equal(np.concatenate([x for x, _ in blocks]), rows) and np.array_equal(np.concatenate([y for _, y in blocks]), labels)
