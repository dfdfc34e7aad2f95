import numpy as np
from tessera.plans import tree_jobs


def test_earlier_grid_point_wins_ties():
    scores = [("d", "f", 1, {"a": 1}, 0.4), ("d", "f", 2, {"a": 2}, 0.7), ("d", "f", 3, {"a": 3}, 0.7), ("e", "f", 1, {"a": 1}, 0.0)]
    assert tree_jobs.choose(scores) == {"d": {"f": {"a": 2}}, "e": {"f": {"a": 1}}}
