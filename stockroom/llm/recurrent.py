"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial_weights(inputs: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"out": (2 * hidden,), "bias": (1,), "attend": (2 * hidden, hidden), "focus": (hidden,)}
    for way in ("forward", "backward"):
        shapes |= {f"{way}_in": (inputs, 3 * hidden), f"{way}_bias": (3 * hidden,), f"{way}_state": (hidden, 3 * hidden)}
    return {
        name: np.zeros(shape, np.float32)
        if "bias" in name
        else (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        for name, shape in shapes.items()
    }


def _run(projected: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states over (time, batch, 3 * hidden) projected inputs; ``keep`` gets what the backward pass needs."""
    steps, batch, width = projected.shape
    size = width // 3
    h = np.zeros((batch, size), projected.dtype)
    states = np.empty((steps, batch, size), projected.dtype)
    for t in range(steps):
        recurrent = h @ state
        gates = _sigmoid(projected[t, :, : 2 * size] + recurrent[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(projected[t, :, 2 * size :] + reset * recurrent[:, 2 * size :])
        if keep is not None:
            keep.append((h, recurrent[:, 2 * size :], update, reset, new))
        h = new + update * (h - new)
        states[t] = h
    return states


def _pool(states: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    seen = np.tanh(states @ weights["attend"])
    focus = seen @ weights["focus"]
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    return seen, share, (share[:, :, None] * states).sum(axis=0)


def project(inputs: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Input side of both directions; computed once per distinct word, however often the word occurs."""
    return tuple(inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"] for way in ("forward", "backward"))


def logits(projected: tuple[np.ndarray, np.ndarray], windows: np.ndarray, weights: Weights) -> np.ndarray:
    """Log odds of each row of ``windows``, which holds positions in the projected words."""
    ahead = _run(projected[0][windows.T], weights["forward_state"])
    back = _run(projected[1][windows.T[::-1]], weights["backward_state"])[::-1]
    return _pool(np.concatenate([ahead, back], axis=2), weights)[2] @ weights["out"] + weights["bias"][0]


def loss_and_gradient(inputs: np.ndarray, labels: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean cross entropy over (time, batch, inputs) and its gradient."""
    batch, runs = len(labels), {}
    states = []
    for way in ("forward", "backward"):
        x = inputs if way == "forward" else inputs[::-1]
        keep: list = []
        h = _run(x @ weights[f"{way}_in"] + weights[f"{way}_bias"], weights[f"{way}_state"], keep)
        runs[way] = x, keep
        states.append(h if way == "forward" else h[::-1])
    both = np.concatenate(states, axis=2)
    seen, share, pooled = _pool(both, weights)
    out = pooled @ weights["out"] + weights["bias"][0]
    loss = float(np.mean(np.logaddexp(0, out) - labels * out))

    d_out = (_sigmoid(out) - labels) / batch
    gradient = {"out": pooled.T @ d_out, "bias": d_out.sum(keepdims=True)}
    d_pooled = d_out[:, None] * weights["out"]
    d_share = (both * d_pooled).sum(axis=2)
    d_focus = share * (d_share - (share * d_share).sum(axis=0))
    gradient["focus"] = np.tensordot(d_focus, seen, 2)
    d_seen = d_focus[:, :, None] * weights["focus"] * (1 - seen**2)
    gradient["attend"] = np.tensordot(both, d_seen, ((0, 1), (0, 1)))
    d_both = share[:, :, None] * d_pooled + d_seen @ weights["attend"].T

    size = both.shape[2] // 2
    for way, d_states in (("forward", d_both[:, :, :size]), ("backward", d_both[::-1, :, size:])):
        x, keep = runs[way]
        recurrent_weights = weights[f"{way}_state"]
        d_projected = np.empty((*x.shape[:2], 3 * size), x.dtype)
        d_recurrent_weights = np.zeros_like(recurrent_weights)
        d_h = np.zeros_like(d_states[0])
        for t in range(len(x) - 1, -1, -1):
            before, recurrent_new, update, reset, new = keep[t]
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - update) * (1 - new**2)
            d_update = d_h * (before - new) * update * (1 - update)
            d_reset = d_new * recurrent_new * reset * (1 - reset)
            d_projected[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_recurrent = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_recurrent_weights += before.T @ d_recurrent
            d_h = d_h * update + d_recurrent @ recurrent_weights.T
        gradient[f"{way}_in"] = np.tensordot(x, d_projected, ((0, 1), (0, 1)))
        gradient[f"{way}_bias"] = d_projected.sum(axis=(0, 1))
        gradient[f"{way}_state"] = d_recurrent_weights
    return loss, gradient


@dataclass
class Adam:
    """Gradient descent with running moments of the gradient."""

    rate: float = 0.01
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def apply(self, weights: Weights, gradient: Weights) -> None:
        self.steps += 1
        for name, g in gradient.items():
            first, second = self.moments.get(name, (np.zeros_like(g), np.zeros_like(g)))
            first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
            self.moments[name] = first, second
            scale = np.sqrt(second / (1 - 0.999**self.steps)) + 1e-8
            weights[name] = (weights[name] - self.rate * first / (1 - 0.9**self.steps) / scale).astype(np.float32)
