"""The quality model's value against all pairs of features, and what only pairs can tell."""

from itertools import combinations

import numpy as np
import pytest

from tradelake.llm.quality import FactorisationMachine


def test_value_is_the_sum_over_all_pairs():
    random = np.random.default_rng(3)
    machine = FactorisationMachine(np.zeros((0, 1)), np.arange(40), rank=4)
    machine.w[:], machine.v[:], machine.bias[:] = random.normal(size=40), random.normal(size=(40, 4)), 0.3
    for size in (0, 1, 2, 25):
        features, values = random.choice(40, size, replace=False), random.normal(size=size)
        pairs = sum(machine.v[features[a]] @ machine.v[features[b]] * values[a] * values[b] for a, b in combinations(range(size), 2))
        assert machine.value(features, values) == pytest.approx(0.3 + machine.w[features] @ values + pairs)


def test_pairs_tell_what_single_words_cannot():
    machine = FactorisationMachine(np.zeros((0, 1)), np.arange(3), rank=4)
    seen = [(np.array(features), np.ones(len(features))) for features in ([2], [0, 2], [1, 2], [0, 1, 2])]
    machine.fit(seen, np.array([0.0, 1.0, 1.0, 0.0]), steps=1000)  # either word alone is good, both or none are not
    assert [machine.value(*text) > 0 for text in seen] == [False, True, True, False]
