"""Best-scored items by two factor vectors: the same as by trying all, with few items tried."""

import numpy as np
import pytest
from shelfwise.operators import factorization as fz


class Model:
    """Made-up factors in place of a fitted model; trying every item is an error unless allowed."""

    def __init__(self, spark, users, items):
        self.rank = users.shape[1]
        self.userFactors, self.itemFactors = (
            spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(side)], "id int, features array<float>") for side in (users, items)
        )


@pytest.fixture(scope="module")
def factors():
    rng = np.random.default_rng(4)
    users, items = (rng.normal(size=(n, 4)).astype(np.float32) for n in (600, 5000))
    items *= rng.pareto(3, size=(5000, 1)).astype(np.float32) + 0.1
    items[70:90] = items[np.argmax(np.linalg.norm(items, axis=1))]  # equal items tie
    return users, items


def expected(users, items, u, n):
    scores = sum(users[u, k].astype(float) * items[:, k] for k in range(users.shape[1])).astype(np.float32)
    return np.lexsort((np.arange(len(items)), -scores))[:n].tolist()


def test_lists_are_those_of_trying_all_items(spark, factors):
    got = fz.als_top_lists(Model(spark, *factors), 15).collect()
    assert len(got) == 600
    for r in got:
        assert [e.gid for e in r.recs] == expected(*factors, r.uid, 15)


def test_many_items_of_equal_length_are_settled_without_trying_all_pairs(spark):
    rng = np.random.default_rng(7)
    users, items = (rng.normal(size=(n, 4)) for n in (40, 20_000))
    users, items = (v.astype(np.float32) for v in (users, items / np.linalg.norm(items, axis=1, keepdims=True)))
    got = fz.als_top_lists(Model(spark, users, items), 15).collect()
    assert len(got) == 40
    for r in got:
        assert [e.gid for e in r.recs] == expected(users, items, r.uid, 15)
