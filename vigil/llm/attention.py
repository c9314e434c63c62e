"""A small causal self-attention model over token classes, in numpy.

Each token belongs to a class. The model gives the class of the next token: one
attention head sees the classes before it in a window, and what the last token
alone tells comes in as prior logits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES, WIDTH, WINDOW = 64, 16, 32
#: Tokens scored by each window after the first; the rest is context.
STRIDE = 24
_SHAPES = {
    "embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "last": (CLASSES, CLASSES),
}
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))
#: Scores are cut here, so that their exponentials stay finite.
_HIGHEST = np.float32(60)


def initial(seed: int = 1) -> np.ndarray:
    """Fresh weights, all in one vector."""
    rng = np.random.default_rng(seed)
    scale = {"last": 0.0, "out": 0.0}
    return np.concatenate(
        [(rng.normal(size=shape) * scale.get(name, 0.2)).ravel() for name, shape in _SHAPES.items()]
    ).astype(np.float32)


def unpack(vector: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parts of a weight vector."""
    parts, at = {}, 0
    for name, shape in _SHAPES.items():
        size = shape[0] * shape[1]
        parts[name] = vector[at : at + size].reshape(shape)
        at += size
    return parts


def _cut(x: np.ndarray) -> np.ndarray:
    """In place. Few arrays have anything to cut, and looking is cheaper than cutting."""
    return np.minimum(x, _HIGHEST, out=x) if x.size and x.max() > _HIGHEST else x


def _exp(x: np.ndarray) -> np.ndarray:
    """In place."""
    return np.exp(_cut(x), out=x)


def _sums(x: np.ndarray) -> np.ndarray:
    """Over the last axis."""
    return x @ np.ones(x.shape[-1], x.dtype)


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One product for all windows."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def _attend(w: dict[str, np.ndarray], before: np.ndarray, first: int = 0) -> tuple[np.ndarray, ...]:
    """What each place is, the same with places last, and for places from ``first``
    on the share of each place in what they see and the mean of those places. Queries
    meet keys, and values the output, in one product of their weights."""
    n = before.shape[1]
    x = w["embed"].take(before, 0)
    x += w["place"][:n]
    across = x.transpose(0, 2, 1).copy()  # products with a mere view take several times as long
    seen = _exp(_times(x[:, first:], w["query"] @ w["key"].T) @ across)
    seen *= _PAST[first:n, :n]
    seen /= _sums(seen)[..., None]
    return x, across, seen, seen @ x


def _logits(w: dict[str, np.ndarray], context: np.ndarray, last: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """A row of class logits for each place."""
    logits = context.reshape(-1, WIDTH) @ (w["value"] @ w["out"])
    if "last" in w:
        logits += w["last"].take(last.ravel(), 0)
    logits += prior
    return logits


def log_probabilities(
    w: dict[str, np.ndarray], before: np.ndarray, prior: np.ndarray, classes: np.ndarray, first: int = 0
) -> np.ndarray:
    """Natural log probabilities of ``classes``, each after the class of
    ``before`` at its place and those to the left, for a batch of windows.
    ``prior`` has a row of class logits for each place. Places before ``first``
    are context only: ``prior``, ``classes`` and the result lack them. Weights
    without ``last`` are for a ``prior`` that includes it."""
    logits = _cut(_logits(w, _attend(w, before, first)[-1], before[:, first:], prior))
    chosen = logits[np.arange(len(logits)), classes.ravel()]
    return (chosen - np.log(_sums(np.exp(logits, out=logits)))).reshape(classes.shape)


def gradient(vector: np.ndarray, before: np.ndarray, prior: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Of the mean negative log probability over full windows."""
    w, grad = unpack(vector), np.zeros_like(vector)
    g = unpack(grad)
    x, across, seen, context = _attend(w, before)
    flat = before.ravel()
    error = _exp(_logits(w, context, before, prior))
    error *= (1 / (_sums(error) * len(flat)))[:, None]
    error[np.arange(len(flat)), classes.ravel()] -= 1 / len(flat)

    # Rows of the same class are summed up in runs.
    order = np.argsort(flat, kind="stable")
    ordered = flat[order]
    runs = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    g["last"][ordered[runs]] = np.add.reduceat(error.take(order, 0), runs)

    d_both = context.reshape(-1, WIDTH).T @ error
    g["value"][:], g["out"][:] = d_both @ w["out"].T, w["value"].T @ d_both
    d_context = (error @ (w["value"] @ w["out"]).T).reshape(context.shape)
    d_seen = d_context @ across
    d_seen -= _sums(d_context * context)[..., None]
    d_seen *= seen
    by_query, by_key = d_seen @ x, d_seen.transpose(0, 2, 1) @ x
    d_both = x.reshape(-1, WIDTH).T @ by_query.reshape(-1, WIDTH)
    g["query"][:], g["key"][:] = d_both @ w["key"], d_both.T @ w["query"]
    both = w["query"] @ w["key"].T
    d_x = seen.transpose(0, 2, 1) @ d_context
    d_x += _times(by_query, both.T)
    d_x += _times(by_key, both)
    g["embed"][ordered[runs]] = np.add.reduceat(d_x.reshape(-1, WIDTH).take(order, 0), runs)
    g["place"][: d_x.shape[1]] = d_x.sum(0)
    return grad


@dataclass
class Adam:
    """Adam steps on a weight vector."""

    weights: np.ndarray
    rate: float

    def __post_init__(self) -> None:
        self.mean, self.square, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    def step(self, grad: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (grad - self.mean)
        self.square += 0.01 * (grad * grad - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        self.weights = self.weights - np.float32(self.rate) * mean / (np.sqrt(square) + np.float32(1e-8))


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts of the given sizes that lie one after another: the
    first token of each window, and how many of its tokens are context only.
    The first window of a text scores all its tokens, the others their last
    ``STRIDE``, so each token is scored once."""
    more = np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    count = np.where(sizes > 0, 1 + more, 0)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(np.cumsum(sizes) - sizes, count) + number * STRIDE
    return start, np.where(number > 0, WINDOW - STRIDE, 0)
