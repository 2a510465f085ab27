"""Gradient checks for the attention network and learning a planted signal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from bagspark.operators import scoring
from bagspark.operators.networks import NETWORKS, AttentionWeights, attention_loss_and_grad


@pytest.mark.parametrize("network", NETWORKS.values())
def test_attention_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    D, K, L = 6, 3, 4
    wts = network.init(D, K, L, seed=1)
    wts.W = rng.normal(size=(K, D))
    wts.b = rng.normal(size=K)
    H = rng.normal(size=(7, D))
    _, grad, _ = attention_loss_and_grad(wts, H, 2)
    v = wts.as_vector()
    eps = 1e-6
    for i in range(v.size):
        up, down = v.copy(), v.copy()
        up[i] += eps
        down[i] -= eps
        lu, _, _ = attention_loss_and_grad(network.from_vector(up, L, D, K), H, 2)
        ld, _, _ = attention_loss_and_grad(network.from_vector(down, L, D, K), H, 2)
        assert abs((lu - ld) / (2 * eps) - grad[i]) < 1e-6


def test_models_of_one_width_read_a_batch_of_tiles_once(monkeypatch):
    rng, read, matrix = np.random.default_rng(2), [], scoring._feature_matrix
    monkeypatch.setattr(scoring, "_feature_matrix", lambda col, width: read.append(width) or matrix(col, width))
    H = rng.normal(size=(9, 4))
    models = [scoring.StoredModel(f"m{i}", "attention_mil", "Low", 4, ["a", "b"], AttentionWeights.init(4, 2, seed=i)) for i in range(5)]
    place = {k: pa.array([*range(9)], pa.int32()) for k in ("tile_idx", "loc_x", "loc_y")}
    slides = ["s1", "s2", "s1"] * 3
    batch = pa.RecordBatch.from_pydict({"preset": ["Low"] * 9, "slide": slides, "bucket": pa.array([0] * 9, pa.int32()), "features": H.tolist(), **place})
    (sums,) = scoring.partial_kernel(models)(iter([batch]))
    scores = [*scoring.tile_score_kernel(models)(iter([batch]))]
    assert read == [4, 4]
    found = {(r["model"], r["slide"]): r for r in sums.to_pylist()}
    for model, own in zip(models, scores):
        np.testing.assert_allclose(own.column("score").to_numpy(), model.weights.scores(H))
        for slide in ("s1", "s2"):
            r, want = found[model.name, slide], model.weights.partial(H[np.array(slides) == slide])
            np.testing.assert_allclose([r["smax"], r["ssum"], *r["z"]], [want[0], want[1], *want[2]])
