"""A small gated recurrent network over word classes, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: Steps that gradients flow back through; the state itself is carried on across windows.
WINDOW_STEPS = 16
LEAST_STEPS = 200


def shapes(classes: int) -> list[tuple[int, ...]]:
    return [(classes, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, classes), (classes,)]


def parts_of(weights: np.ndarray, classes: int) -> list[np.ndarray]:
    """The flat weights as input table, recurrent matrix, output matrix and output bias."""
    parts, at = [], 0
    for shape in shapes(classes):
        size = int(np.prod(shape))
        parts.append(weights[at:at + size].reshape(shape))
        at += size
    return parts


def initial_weights(classes: int, seed: int = 1) -> np.ndarray:
    size = sum(int(np.prod(shape)) for shape in shapes(classes))
    weights = np.random.default_rng(seed).normal(0, 0.15, size).astype(np.float32)
    weights[-classes:] = 0
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def advance(table: np.ndarray, recurrent: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the network; class 0 ends a text, so the state starts anew after it."""
    state = state * (inputs != 0)[:, None]
    given, held = table[inputs], state @ recurrent
    gates = _sigmoid(given[:, :2 * HIDDEN] + held[:, :2 * HIDDEN])
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN:] + reset * held[:, 2 * HIDDEN:])
    return new + update * (state - new), state, update, reset, new, held[:, 2 * HIDDEN:]


def gradient(weights: np.ndarray, classes: int, inputs: np.ndarray, targets: np.ndarray,
             state: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient over one window (steps x streams), the state after it, and the mean loss in nats."""
    table, recurrent, output, bias = parts_of(weights, classes)
    steps, kept = [], state
    for row in inputs:
        steps.append(advance(table, recurrent, row, kept))
        kept = steps[-1][0]
    states = np.concatenate([step[0] for step in steps])
    scores = states @ output + bias
    scores -= scores.max(axis=1, keepdims=True)
    share = np.exp(scores)
    share /= share.sum(axis=1, keepdims=True)
    wanted, count = targets.ravel(), targets.size
    loss = float(-np.log(share[np.arange(count), wanted] + 1e-30).mean())
    share[np.arange(count), wanted] -= 1
    share /= count
    result = np.zeros_like(weights)
    to_table, to_recurrent, to_output, to_bias = parts_of(result, classes)
    to_output[:], to_bias[:] = states.T @ share, share.sum(axis=0)
    back = (share @ output.T).reshape(len(inputs), -1, HIDDEN)
    given = np.empty((*inputs.shape, 3 * HIDDEN), dtype=np.float32)
    following = np.zeros_like(state)
    for at in range(len(inputs) - 1, -1, -1):
        _, before, update, reset, new, held = steps[at]
        total = back[at] + following
        to_new = total * (1 - update) * (1 - new * new)
        given[at, :, :HIDDEN] = total * (before - new) * update * (1 - update)
        given[at, :, HIDDEN:2 * HIDDEN] = to_new * held * reset * (1 - reset)
        given[at, :, 2 * HIDDEN:] = to_new
        through = given[at].copy()
        through[:, 2 * HIDDEN:] *= reset
        to_recurrent += before.T @ through
        following = (total * update + through @ recurrent.T) * (inputs[at] != 0)[:, None]
    one_hot = (inputs.ravel()[:, None] == np.arange(classes)).astype(np.float32)
    to_table[:] = one_hot.T @ given.reshape(count, -1)
    return result, kept, loss


class Learner:
    """Adam steps over streams of classes, by truncated backpropagation."""

    def __init__(self, weights: np.ndarray, classes: int, rate: float = 0.01):
        self.weights, self.classes, self.rate = weights.copy(), classes, rate
        self.mean, self.square, self.steps = np.zeros_like(weights), np.zeros_like(weights), 0

    def learn(self, tokens: np.ndarray) -> None:
        """Learn from one sequence of texts, each ended by class 0, dealt into parallel streams.

        A sequence too short for ``LEAST_STEPS`` steps is gone through again until it gives that many.
        """
        streams = int(np.clip(len(tokens) // (WINDOW_STEPS * 200), 8, 256))
        length = -(-len(tokens) // streams)
        dealt = np.zeros(streams * length, dtype=np.int64)
        dealt[:len(tokens)] = tokens
        dealt = dealt.reshape(streams, length).T
        before = np.vstack([np.zeros((1, streams), dtype=np.int64), dealt[:-1]])
        for _ in range(-(-LEAST_STEPS * WINDOW_STEPS // length) if length < LEAST_STEPS * WINDOW_STEPS // 2 else 1):
            state = np.zeros((streams, HIDDEN), dtype=np.float32)
            for at in range(0, length, WINDOW_STEPS):
                change, state, _ = gradient(
                    self.weights, self.classes, before[at:at + WINDOW_STEPS], dealt[at:at + WINDOW_STEPS], state
                )
                change /= max(1.0, float(np.linalg.norm(change)))
                self.steps += 1
                self.mean += 0.1 * (change - self.mean)
                self.square += 0.01 * (change * change - self.square)
                mean, square = self.mean / (1 - 0.9 ** self.steps), self.square / (1 - 0.99 ** self.steps)
                self.weights -= self.rate / (1 + self.steps / 500) * mean / (np.sqrt(square) + 1e-6)


def log_likelihoods(weights: np.ndarray, classes: int, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each text's whole class sequence; text ``i`` is ``tokens[first[i]:first[i + 1]]``."""
    table, recurrent, output, bias = parts_of(weights, classes)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    total = np.zeros(len(order))
    state = np.zeros((len(order), HIDDEN), dtype=np.float32)
    inputs = np.zeros(len(order), dtype=np.int64)
    for step in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -step))
        state = advance(table, recurrent, inputs[:active], state[:active])[0]
        scores = state @ output + bias
        wanted = tokens[starts[:active] + step].astype(np.int64)
        peak = scores.max(axis=1)
        total[:active] += scores[np.arange(active), wanted] - peak - np.log(np.exp(scores - peak[:, None]).sum(axis=1))
        inputs = wanted
    result = np.empty(len(order))
    result[order] = total / np.log(10)
    return result
