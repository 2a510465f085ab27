"""NumPy forms of the bag classifiers, used inside Arrow tasks.

* Attention MIL (Ilse et al. 2018): ``s_i = w . tanh(V h_i)``, ``a = softmax(s)`` over
  the bag, ``z = sum a_i h_i``, ``logits = W z + b``.
* Gated attention MIL (same paper): ``s_i = w . (tanh(V h_i) * sigmoid(U h_i))``.
* TransMIL (Shao et al. 2021): square padding, class token, two Nystrom attention
  layers with a convolutional position encoding between them.
* Transformer MIL (Wagner et al. 2023): projection, class token, self-attention blocks,
  classifier.

Only per-bag or per-batch math lives here; the Spark jobs decide which rows a task sees.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np


def softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    m = np.max(x, axis=axis, keepdims=True)
    e = np.exp(x - m)
    return e / np.sum(e, axis=axis, keepdims=True)


@dataclass
class AttentionWeights:
    """Attention pooling and a linear classifier: V [L, D], w [L], W [K, D], b [K].

    A bag may lie in many tasks: ``partial`` sums up the tiles of one, ``merge`` adds such sums
    up, and ``gradient`` gives one task's share of the slope. Another way to pool attention is
    a subclass with its own tensors, ``layers``, ``scores`` and ``score_gradient``.
    """

    V: np.ndarray
    w: np.ndarray
    W: np.ndarray
    b: np.ndarray

    #: Each tensor's name in stored models, in the order of the constructor.
    TENSORS = ("attention.V", "attention.w", "head.weight", "head.bias")

    @staticmethod
    def shapes(L: int, D: int, K: int) -> list[tuple[int, ...]]:
        return [(L, D), (L,), (K, D), (K,)]

    @property
    def n_in(self) -> int:
        return self.V.shape[1]

    def tensors(self) -> list[np.ndarray]:
        return [self.V, self.w, self.W, self.b]

    def layers(self, H: np.ndarray) -> tuple[np.ndarray, ...]:
        """The attention units of tile vectors H [n, D]."""
        return (np.tanh(H @ self.V.T),)

    def scores(self, H: np.ndarray, layers: tuple[np.ndarray, ...] | None = None) -> np.ndarray:
        """Attention logits ``s`` for tile vectors H [n, D], whose ``layers`` may be given."""
        (t,) = layers or self.layers(H)
        return t @ self.w

    def score_gradient(self, H: np.ndarray, slope: np.ndarray, layers: tuple[np.ndarray, ...] | None = None) -> list[np.ndarray]:
        """The slope of the attention tensors, given that of each tile's score."""
        (t,) = layers or self.layers(H)
        return [((slope[:, None] * self.w) * (1 - t * t)).T @ H, slope @ t]

    def learn(self, H: np.ndarray, y: int) -> np.ndarray:
        """Loss of a whole bag, followed by its slope; the bag's units are worked out once."""
        layers = self.layers(H)
        a = softmax(self.scores(H, layers))
        z = a @ H
        loss, by_head, slope = self.classify(z, y)
        by_score = a * (H @ slope - z @ slope)
        return np.concatenate([[loss], *(g.ravel() for g in self.score_gradient(H, by_score, layers)), by_head])

    def partial(self, H: np.ndarray) -> tuple:
        """``(largest score, sum of exponents, weighted sum)`` of some of a bag's tiles."""
        s = self.scores(H)
        e = np.exp(s - s.max())
        return s.max(), e.sum(), e @ H

    @staticmethod
    def merge(parts: list[tuple]) -> tuple:
        """What ``partial`` gives for all the tiles that ``parts`` stand for."""
        top = max(m for m, _, _ in parts)
        return top, sum(t * np.exp(m - top) for m, t, _ in parts), sum(z * np.exp(m - top) for m, _, z in parts)

    def gradient(self, H: np.ndarray, whole: tuple, slope: np.ndarray) -> np.ndarray:
        """The flat slope of the attention tensors over some tiles of a bag.

        ``whole`` is the merged state of the bag, ``slope`` that of the loss by its pooled vector.
        """
        m, total, z = whole
        by_score = np.exp(self.scores(H) - m) / total * (H @ slope - z @ slope / total)
        return np.concatenate([g.ravel() for g in self.score_gradient(H, by_score)])

    def classify(self, z: np.ndarray, y: int) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss of a pooled vector, the flat slope of the classifier, and that of the vector."""
        p = softmax(self.W @ z + self.b)
        loss = -np.log(max(p[y], 1e-300))
        p[y] -= 1
        return loss, np.concatenate([np.outer(p, z).ravel(), p]), self.W.T @ p

    def bag_forward(self, H: np.ndarray):
        """(attention a, pooled z, logits, probs) for one whole bag."""
        a = softmax(self.scores(H))
        z = a @ H
        logits = self.W @ z + self.b
        return a, z, logits, softmax(logits)

    def as_vector(self) -> np.ndarray:
        return np.concatenate([t.ravel() for t in self.tensors()])

    @classmethod
    def from_vector(cls, v: np.ndarray, L: int, D: int, K: int) -> AttentionWeights:
        shapes = cls.shapes(L, D, K)
        cuts = np.cumsum([math.prod(s) for s in shapes])[:-1]
        return cls(*(part.reshape(s).copy() for part, s in zip(np.split(v, cuts), shapes)))

    @classmethod
    def init(cls, D: int, K: int, L: int = 16, seed: int = 42) -> AttentionWeights:
        """Small random attention weights and a zero classifier head."""
        rng = np.random.default_rng(seed)
        *attention, _, _ = cls.shapes(L, D, K)
        return cls(*(rng.normal(0.0, 1.0 / np.sqrt(s[-1]), size=s) for s in attention), np.zeros((K, D)), np.zeros(K))


class GatedAttentionWeights(AttentionWeights):
    """Attention whose units are switched by a second layer: V, U [L, D], w [L], W [K, D], b [K]."""

    TENSORS = ("attention.V", "attention.U", "attention.w", "head.weight", "head.bias")

    def __init__(self, V: np.ndarray, U: np.ndarray, w: np.ndarray, W: np.ndarray, b: np.ndarray):
        self.V, self.U, self.w, self.W, self.b = V, U, w, W, b

    @staticmethod
    def shapes(L: int, D: int, K: int) -> list[tuple[int, ...]]:
        return [(L, D), (L, D), (L,), (K, D), (K,)]

    def tensors(self) -> list[np.ndarray]:
        return [self.V, self.U, self.w, self.W, self.b]

    def layers(self, H: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(H @ self.V.T), 1 / (1 + np.exp(-H @ self.U.T))

    def scores(self, H: np.ndarray, layers: tuple[np.ndarray, ...] | None = None) -> np.ndarray:
        t, gate = layers or self.layers(H)
        return (t * gate) @ self.w

    def score_gradient(self, H: np.ndarray, slope: np.ndarray, layers: tuple[np.ndarray, ...] | None = None) -> list[np.ndarray]:
        t, gate = layers or self.layers(H)
        by_unit = slope[:, None] * self.w
        return [(by_unit * gate * (1 - t * t)).T @ H, (by_unit * t * gate * (1 - gate)).T @ H, slope @ (t * gate)]


#: The networks that can be trained and scored over many tasks, by the name of their architecture.
NETWORKS: dict[str, type[AttentionWeights]] = {"attention_mil": AttentionWeights, "gated_attention_mil": GatedAttentionWeights}


def attention_loss_and_grad(wts: AttentionWeights, H: np.ndarray, y: int):
    """Cross-entropy of one whole bag, its slope as a flat vector, and the class probabilities."""
    m, total, z = whole = wts.partial(H)
    loss, by_head, slope = wts.classify(z / total, y)
    return loss, np.concatenate([wts.gradient(H, whole, slope), by_head]), softmax(wts.W @ (z / total) + wts.b)


@dataclass
class Adam:
    """Adam optimiser state over a flat parameter vector."""

    lr: float
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    t: int = 0
    m: np.ndarray | None = None
    v: np.ndarray | None = None

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(params)
            self.v = np.zeros_like(params)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        mh = self.m / (1 - self.beta1**self.t)
        vh = self.v / (1 - self.beta2**self.t)
        return params - self.lr * mh / (np.sqrt(vh) + self.eps)


# ---------------------------------------------------------------------------
# Transformer-style MIL heads (inference with given or seeded weights).


#: Attention weights that are held at once.
ATTENTION_BLOCK = 1 << 18


def layer_norm(x: np.ndarray, eps: float = 1e-5) -> np.ndarray:
    mu = x.mean(axis=-1, keepdims=True)
    var = x.var(axis=-1, keepdims=True)
    return (x - mu) / np.sqrt(var + eps)


def split_heads(x: np.ndarray, heads: int) -> np.ndarray:
    """[n, d] as [heads, n, d / heads]."""
    return x.reshape(len(x), heads, -1).transpose(1, 0, 2)


def join_heads(x: np.ndarray) -> np.ndarray:
    return x.transpose(1, 0, 2).reshape(x.shape[1], -1)


def attend(q: np.ndarray, k: np.ndarray, v: np.ndarray) -> np.ndarray:
    """What some of a bag's tokens (``k``, ``v``) add to the softmax attention of ``q``.

    Per head and query: the largest logit, the sum of exponents and the weighted sum of
    ``v``, side by side. ``merge_attention`` adds such shares up, ``attended`` ends the sum.
    """
    rows = max(1, ATTENTION_BLOCK // (k.shape[0] * k.shape[1]))
    parts, across = [], np.ascontiguousarray(k.transpose(0, 2, 1))
    for i in range(0, q.shape[1], rows):
        e = q[:, i : i + rows] @ across
        top = e.max(axis=-1, keepdims=True)
        e -= top
        np.exp(e, out=e)
        parts.append(np.concatenate([top, e.sum(axis=-1, keepdims=True), e @ v], axis=-1))
    return np.concatenate(parts, axis=1)


def merge_attention(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    top = np.maximum(a[..., :1], b[..., :1])
    sums = a[..., 1:] * np.exp(a[..., :1] - top) + b[..., 1:] * np.exp(b[..., :1] - top)
    return np.concatenate([top, sums], axis=-1)


def attended(share: np.ndarray) -> np.ndarray:
    return share[..., 2:] / share[..., 1:2]


def pseudo_inverse(a: np.ndarray, steps: int = 6) -> np.ndarray:
    """Moore-Penrose inverse of each matrix by Newton iterations (Xiong et al. 2021)."""
    z = a.transpose(0, 2, 1) / (np.abs(a).sum(-1).max() * np.abs(a).sum(-2).max())
    eye = np.eye(a.shape[-1])[None]
    for _ in range(steps):
        az = a @ z
        z = 0.25 * z @ (13 * eye - az @ (15 * eye - az @ (7 * eye - az)))
    return z


@dataclass
class TransformerWeights:
    """Weights of the transformer MIL heads; ``seeded`` makes reproducible ones."""

    proj: np.ndarray
    cls: np.ndarray
    blocks: list = field(default_factory=list)
    ppeg: list = field(default_factory=list)
    head: np.ndarray | None = None
    head_b: np.ndarray | None = None
    heads: int = 4

    @classmethod
    def seeded(cls, n_in: int, n_out: int, dim: int = 64, n_blocks: int = 2, heads: int = 4, seed: int = 42):
        rng = np.random.default_rng(seed)

        def mat(a, b):
            return rng.normal(0.0, 1.0 / np.sqrt(a), size=(a, b))

        blocks = [
            {
                "Wq": mat(dim, dim), "Wk": mat(dim, dim), "Wv": mat(dim, dim), "Wo": mat(dim, dim),
                "W1": mat(dim, 2 * dim), "W2": mat(2 * dim, dim),
            }
            for _ in range(n_blocks)
        ]
        ppeg = [rng.normal(0.0, 0.1, size=(k, k, dim)) for k in (7, 5, 3)]
        return cls(
            proj=mat(n_in, dim), cls=rng.normal(0.0, 0.02, size=dim), blocks=blocks, ppeg=ppeg,
            head=mat(dim, n_out), head_b=np.zeros(n_out), heads=heads,
        )

    @property
    def n_in(self) -> int:
        return len(self.proj)

    def named(self) -> dict[str, np.ndarray]:
        """Every tensor by its name in stored models."""
        layers = {f"blocks.{i}.{name}": a for i, block in enumerate(self.blocks) for name, a in block.items()}
        kernels = {f"ppeg.{i}": a for i, a in enumerate(self.ppeg)}
        return {"proj": self.proj, "cls": self.cls, **layers, **kernels, "head.weight": self.head, "head.bias": self.head_b}

    @classmethod
    def from_named(cls, tensors: dict, heads: int = 4) -> TransformerWeights:
        """The network of ``named`` tensors, which may be any objects."""
        blocks: dict[int, dict] = {}
        for name, a in tensors.items():
            if name.startswith("blocks."):
                _, i, part = name.split(".")
                blocks.setdefault(int(i), {})[part] = a
        kernels = sorted(name for name in tensors if name.startswith("ppeg."))
        return cls(
            tensors["proj"], tensors["cls"], [blocks[i] for i in sorted(blocks)], [tensors[k] for k in kernels],
            tensors["head.weight"], tensors["head.bias"], heads,
        )

    @property
    def TENSORS(self) -> tuple[str, ...]:
        return tuple(self.named())

    def tensors(self) -> list[np.ndarray]:
        return list(self.named().values())

    def as_vector(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.tensors()])

    @classmethod
    def init(cls, D: int, K: int, L: int = 32, seed: int = 42) -> TransformerWeights:
        return cls.seeded(D, K, dim=L, seed=seed)

    @classmethod
    def from_vector(cls, v: np.ndarray, L: int, D: int, K: int) -> TransformerWeights:
        like = cls.init(D, K, L).named()
        cuts = np.cumsum([a.size for a in like.values()])[:-1]
        return cls.from_named({name: part.reshape(a.shape).copy() for (name, a), part in zip(like.items(), np.split(v, cuts))})
