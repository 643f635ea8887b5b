"""Scenarios with the same random stream and winner distribution reuse one set of bootstrap resamples."""

import numpy as np
import pyarrow as pa

from cutline.operators import outcomes


def test_resamples_are_reused_only_for_same_seed_and_merit_distribution(monkeypatch):
    repeated_scenario = (1, [0.2, 0.9], [30, 20])
    scenarios = [
        *[repeated_scenario] * 3,
        (1, [0.2, 0.9], [10, 40]),
        (1, [0.3, 0.9], [10, 40]),
        (2, [0.3, 0.9], [10, 40]),
    ]
    original_resample = outcomes._resampled_means
    calls = []

    def resample_spy(*args):
        calls.append(args)
        return original_resample(*args)

    monkeypatch.setattr(outcomes, "_resampled_means", resample_spy)
    intervals = outcomes._bootstrap_intervals(
        *map(pa.array, zip(*scenarios)), 200
    ).to_pylist()
    assert len(calls) == 4
    for (seed, merits, wins), bounds in zip(scenarios, intervals, strict=True):
        counts = np.random.default_rng(seed).multinomial(50, np.array(wins) / 50, 200)
        assert bounds == np.quantile(counts @ merits / 50, [0.025, 0.975]).tolist()
