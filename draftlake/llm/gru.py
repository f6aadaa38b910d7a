"""A gated recurrent unit in numpy that predicts sequences of small whole numbers.

The softmax over outputs is factored: first the group of the next number, then its place in
the group. Training is truncated backpropagation through time; states are carried from one
window to the next, in training as in scoring, so a sequence may have any length."""

from __future__ import annotations

import numpy as np

PLACES = 16
#: Steps that are scored together, and sequences that run side by side: they fit a core's cache.
WINDOW, BESIDE = 16, 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.tanh(np.multiply(x, 0.5, out=x), out=x)
    x *= 0.5
    x += 0.5
    return x


def _softmax(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each column: the log-probability of its target, and the exponentials with their sum. Changes ``x``."""
    x -= x.max(0)
    chosen = x[target, np.arange(len(target))]
    total = np.exp(x, out=x).sum(0)
    return chosen - np.log(total), x, total


class GRU:
    """``parts``: inputs by number (3h gates each), recurrent weights, and the two output layers."""

    def __init__(self, numbers: int, hidden: int = 24, seed: int = 7):
        rng, groups = np.random.default_rng(seed), -(-numbers // PLACES)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.hidden = hidden
        self.parts = {"input": draw(groups * PLACES, 3 * hidden, scale=0.1), "gates": draw(hidden, 2 * hidden, scale=0.2),
                      "new": draw(hidden, hidden, scale=0.2), "group": draw(hidden + 1, groups, scale=0.05),
                      "place": draw(groups, hidden + 1, PLACES, scale=0.05)}

    def _step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """A column for each sequence, as everywhere below: the gates are then whole blocks of memory."""
        n = self.hidden
        gates = self.parts["gates"].T @ h
        gates += x[:2 * n]
        keep, reset = (gates := _sigmoid(gates))[:n], gates[n:]
        new = self.parts["new"].T @ (reset * h)
        new += x[2 * n:]
        np.tanh(new, out=new)
        out = h - new
        out *= keep
        out += new
        return out, keep, reset, new

    def _outputs(self, states: np.ndarray, target: np.ndarray, learn: bool = False):
        """Log-probabilities of the targets; with ``learn`` also the gradients of their sum.

        The last row of ``states`` is 1. Columns are sorted by group, so each group is one product."""
        group, place, every = (target // PLACES).astype(np.uint16), target % PLACES, np.arange(len(target))
        order = np.argsort(group, kind="stable")
        states, group, place = states.take(order, 1), group[order], place[order]
        ends = np.searchsorted(group, np.arange(len(self.parts["place"]) + 1, dtype=np.uint16)).tolist()
        spans = [(g, a, b) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        by_place = np.empty((PLACES, len(target)), np.float32)
        for g, a, b in spans:
            by_place[:, a:b] = self.parts["place"][g].T @ states[:, a:b]
        of_group, by_group, groups = _softmax(self.parts["group"].T @ states, group)
        of_place, by_place, places = _softmax(by_place, place)
        logs = np.empty(len(target), np.float32)
        logs[order] = of_group + of_place
        if not learn:
            return logs, None, {}
        by_group /= -groups
        by_group[group, every] += 1
        by_place /= -places
        by_place[place, every] += 1
        slope = {"group": states @ by_group.T, "place": np.zeros_like(self.parts["place"])}
        sorted_back = self.parts["group"] @ by_group
        for g, a, b in spans:
            slope["place"][g] = states[:, a:b] @ by_place[:, a:b].T
            sorted_back[:, a:b] += self.parts["place"][g] @ by_place[:, a:b]
        unsorted = np.empty_like(order)
        unsorted[order] = every
        return logs, sorted_back.take(unsorted, 1), slope

    def fit(self, stream: np.ndarray, epochs: int = 3, streams: int = 64, steps: int = 16, rate: float = 0.01,
            last_rate: float = 0.0) -> None:
        """Learns to predict each number of ``stream`` from those before it (Adam).

        The stream is cut into ``streams`` parts that are read side by side. The pace falls evenly
        from ``rate`` to ``last_rate``."""
        streams = max(1, min(streams, len(stream) - 1))
        length = -(-(len(stream) - 1) // streams)
        if length < 1:
            return
        starts = np.linspace(0, len(stream) - 1 - length, streams).astype(np.int64)  # the parts cover all
        weights, at = np.concatenate([p.ravel() for p in self.parts.values()]), 0
        for k, part in self.parts.items():  # views, so that one update moves them all
            self.parts[k] = weights[at:at + part.size].reshape(part.shape)
            at += part.size
        mean, square, root = (np.zeros_like(weights) for _ in range(3))
        t = 0
        windows = range(0, length, steps)
        for _ in range(epochs):
            h = np.zeros((self.hidden, streams), np.float32)
            for at in windows:
                window = stream[np.arange(at, min(at + steps, length) + 1)[:, None] + starts]
                h, slope = self._gradient(window[:-1], window[1:], h)
                t += 1
                pace = rate + (last_rate - rate) * t / (epochs * len(windows) + 1)
                g = np.concatenate([slope[k].ravel() for k in self.parts])
                g /= window[1:].size
                np.clip(g, -1, 1, out=g)
                mean += 0.1 * (g - mean)
                g *= g
                g -= square
                g *= 0.01
                square += g
                np.sqrt(np.divide(square, 1 - 0.99 ** t, out=root), out=root)
                root += 1e-7
                np.divide(mean, root, out=root)
                root *= pace / (1 - 0.9 ** t)
                weights += root

    def _gradient(self, before: np.ndarray, after: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, dict]:
        """One window of backpropagation, a row for each step: the state after it, and the gradients."""
        n, (steps, streams) = self.hidden, before.shape
        old, keep, reset, new = np.empty((4, steps, n, streams), np.float32)
        states = np.ones((n + 1, steps, streams), np.float32)
        for t in range(steps):
            old[t] = h
            h, keep[t], reset[t], new[t] = self._step(self.parts["input"].take(before[t], 0).T, h)
            states[:n, t] = h
        _, back, slope = self._outputs(states.reshape(n + 1, -1), after.ravel(), learn=True)
        back = back.reshape(states.shape)
        # What a slope is multiplied by on its way through each gate's function, for all steps at once.
        through_keep, through_reset, through_new = (old - new) * keep * (1 - keep), old * reset * (1 - reset), (1 - keep) * (1 - new * new)
        later, inner = np.zeros_like(h), np.empty((steps, 3 * n, streams), np.float32)
        for t in reversed(range(steps)):
            d, own = back[:n, t] + later, inner[t]
            np.multiply(d, through_keep[t], out=own[:n])
            np.multiply(d, through_new[t], out=own[2 * n:])
            d_mixed = self.parts["new"] @ own[2 * n:]
            np.multiply(d_mixed, through_reset[t], out=own[n:2 * n])
            later = self.parts["gates"] @ own[:2 * n]
            later += np.multiply(d, keep[t], out=d)
            later += np.multiply(d_mixed, reset[t], out=d_mixed)
        reset *= old
        slope |= {"new": (reset @ inner[:, 2 * n:].transpose(0, 2, 1)).sum(0), "gates": (old @ inner[:, :2 * n].transpose(0, 2, 1)).sum(0),
                  "input": np.zeros_like(self.parts["input"])}
        order = np.argsort(numbers := before.ravel().astype(np.uint16), kind="stable")
        first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
        by_number = inner.transpose(0, 2, 1).reshape(-1, 3 * n).take(order, 0)
        slope["input"][numbers[order[first]]] = np.add.reduceat(by_number, first, axis=0)
        return h, slope

    def log_likelihood(self, sequences: list[np.ndarray], first: int) -> np.ndarray:
        """The natural log-probability of each whole sequence, ``first`` standing before it.

        Sequences of similar length run side by side, longest first, so those that have ended drop out."""
        order, total = np.argsort([-len(s) for s in sequences], kind="stable"), np.zeros(len(sequences))
        for at in range(0, len(order), BESIDE):
            some = order[at:at + BESIDE]
            total[some] = self._together([sequences[i] for i in some], first)
        return total

    def _together(self, sequences: list[np.ndarray], first: int) -> np.ndarray:
        lengths, total, n = np.array([len(s) for s in sequences]), np.zeros(len(sequences)), self.hidden
        flat = np.concatenate([x for s in sequences for x in ([first], s)]).astype(np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        h = np.zeros((n, len(sequences)), np.float32)
        for at in range(0, int(lengths[0]), WINDOW):
            steps = min(WINDOW, int(lengths[0]) - at)
            going = np.searchsorted(-lengths, -(at + np.arange(steps))).tolist()
            states, after, done = np.ones((n + 1, sum(going)), np.float32), [], 0
            for t, live in enumerate(going):
                where = starts[:live] + (at + t)
                h = self._step(self.parts["input"].take(flat[where], 0).T, h[:, :live])[0]
                states[:n, done:done + live] = h
                after.append(flat[where + 1])
                done += live
            logs, *_ = self._outputs(states, np.concatenate(after))
            owner = np.concatenate([np.arange(live) for live in going])
            total[:going[0]] += np.bincount(owner, weights=logs, minlength=going[0])
        return total
