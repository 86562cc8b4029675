"""A character tagger in numpy: a bidirectional LSTM scores tags, a linear-chain CRF joins them into a series.

Small enough to be trained on the driver in seconds and sent to executors whole. All windows have the same length.
"""

from __future__ import annotations

import numpy as np

LEARNING_RATE = 0.01
_DECAY, _SQUARE_DECAY = 0.9, 0.99


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class SequenceTagger:
    """Tags every symbol of a window. Symbols and tags are small integers."""

    def __init__(self, symbols: int, tags: int, embedding: int = 12, hidden: int = 20, seed: int = 0) -> None:
        source = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (source.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        # The first axis of size two is the direction of reading.
        self.weights = {
            "embedding": weights(symbols, embedding) * np.float32(np.sqrt(symbols / embedding)),
            "input": weights(2, embedding, 4 * hidden),
            "memory": weights(2, hidden, 4 * hidden),
            "bias": np.zeros((2, 1, 4 * hidden), np.float32),
            "output": weights(2 * hidden, tags),
            "output_bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
            "start": np.zeros(tags, np.float32),
        }
        self.weights["bias"][:, :, hidden : 2 * hidden] = 1  # remember at first
        self._hidden = hidden

    def _read(self, symbols: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Tag scores (place, window, tag) of windows (window, place), and what the way back needs."""
        w, size = self.weights, self._hidden
        by_symbol, order = w["embedding"] @ w["input"] + w["bias"], symbols.T
        gates = np.stack([by_symbol[0][order], by_symbol[1][order[::-1]]], axis=1)
        length, _, count, _ = gates.shape
        states = np.zeros((length + 1, 2, count, size), np.float32)
        cells = np.zeros_like(states)
        for t in range(length):
            gate = gates[t]
            gate += states[t] @ w["memory"]
            gate[..., : 3 * size] *= 0.5
            np.tanh(gate, out=gate)
            gate[..., : 3 * size] += 1
            gate[..., : 3 * size] *= 0.5
            cells[t + 1] = gate[..., size : 2 * size] * cells[t] + gate[..., :size] * gate[..., 3 * size :]
            states[t + 1] = gate[..., 2 * size : 3 * size] * np.tanh(cells[t + 1])
        both = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1)
        return both @ w["output"] + w["output_bias"], {"gates": gates, "states": states, "cells": cells, "both": both}

    def _score_changes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Loss of the right tags (place, window), and its slopes by CRF weights and by scores."""
        moves, length = self.weights["moves"], len(scores)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0] + self.weights["start"]
        for t in range(1, length):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        slopes = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores + backward)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        places, windows = np.indices(tags.shape)
        right = scores[places, windows, tags].sum() + moves[tags[:-1], tags[1:]].sum() + self.weights["start"][tags[0]].sum()
        np.subtract.at(slopes, (places, windows, tags), 1)
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        return float(total.sum() - right), {"moves": pairs, "start": slopes[0].sum(axis=0)}, slopes

    def slopes(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of windows and its slope by every weight."""
        w, size = self.weights, self._hidden
        scores, kept = self._read(symbols)
        loss, found, by_score = self._score_changes(scores, tags.T)
        found["output"] = np.tensordot(kept["both"], by_score, axes=([0, 1], [0, 1]))
        found["output_bias"] = by_score.sum(axis=(0, 1))
        by_both = by_score @ w["output"].T
        by_state = np.stack([by_both[..., :size], by_both[::-1, :, size:]], axis=1)
        gates, cells = kept["gates"], kept["cells"]
        by_gate = np.empty_like(gates)
        next_state, next_cell = np.zeros_like(by_state[0]), np.zeros_like(by_state[0])
        for t in range(len(gates) - 1, -1, -1):
            enter, keep, show, new = (gates[t][..., k * size : (k + 1) * size] for k in range(4))
            state, shown = by_state[t] + next_state, np.tanh(cells[t + 1])
            cell = next_cell + state * show * (1 - shown * shown)
            by_gate[t, ..., :size] = cell * new * enter * (1 - enter)
            by_gate[t, ..., size : 2 * size] = cell * cells[t] * keep * (1 - keep)
            by_gate[t, ..., 2 * size : 3 * size] = state * shown * show * (1 - show)
            by_gate[t, ..., 3 * size :] = cell * enter * (1 - new * new)
            next_state, next_cell = by_gate[t] @ w["memory"].transpose(0, 2, 1), cell * keep
        seen = w["embedding"][symbols.T]
        found["input"] = np.einsum("tdne,tdng->deg", np.stack([seen, seen[::-1]], axis=1), by_gate, optimize=True)
        found["memory"] = np.einsum("tdnh,tdng->dhg", kept["states"][:-1], by_gate, optimize=True)
        found["bias"] = by_gate.sum(axis=(0, 2))[:, None, :]
        by_seen = by_gate @ w["input"].transpose(0, 2, 1)
        found["embedding"] = np.zeros_like(w["embedding"])
        np.add.at(found["embedding"], symbols.T, by_seen[:, 0] + by_seen[::-1, 1])
        return loss / len(symbols), {name: slope / len(symbols) for name, slope in found.items()}

    def train(self, symbols: np.ndarray, tags: np.ndarray, steps: int, batch: int = 48, seed: int = 0) -> None:
        """Fit labelled windows by stochastic gradient descent with momentum and a rate for each weight."""
        source = np.random.default_rng(seed)
        moment = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = source.integers(0, len(symbols), batch)
            _, slopes = self.slopes(symbols[chosen], tags[chosen])
            length = np.sqrt(sum(float((slope * slope).sum()) for slope in slopes.values()))
            rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, slope in slopes.items():
                slope = slope * min(1.0, 5 / max(length, 1e-9))
                moment[name] += (1 - _DECAY) * (slope - moment[name])
                square[name] += (1 - _SQUARE_DECAY) * (slope * slope - square[name])
                step_size = moment[name] / (1 - _DECAY**step) / (np.sqrt(square[name] / (1 - _SQUARE_DECAY**step)) + 1e-6)
                self.weights[name] -= (rate * step_size).astype(np.float32)

    def best_tags(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest series of tags of every window, and how far each tag scores above tag 0 at its place."""
        scores, _ = self._read(symbols)
        moves, length = self.weights["moves"], len(scores)
        best = np.empty_like(scores)
        best[0] = scores[0] + self.weights["start"]
        plain = best[0, :, 0].copy()
        for t in range(1, length):
            ways = best[t - 1][:, :1] + moves[0]
            for tag in range(1, len(moves)):
                np.maximum(ways, best[t - 1][:, tag : tag + 1] + moves[tag], out=ways)
            best[t] = ways + scores[t]
            plain = plain + moves[0, 0] + scores[t, :, 0]
        tags, above = np.zeros(scores.shape[:2], dtype=np.int64), np.zeros(scores.shape[:2], dtype=scores.dtype)
        # Most windows hold nothing: no series of tags is likelier there than tag 0 throughout.
        marked = np.flatnonzero(best[-1].max(axis=1) > plain)
        tags[-1, marked] = best[-1, marked].argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[t - 1, marked] = (best[t - 1, marked] + moves[:, tags[t, marked]].T).argmax(axis=1)
        above[:, marked] = np.take_along_axis(scores[:, marked], tags[:, marked, None], axis=2)[..., 0] - scores[:, marked, 0]
        return tags.T, above.T
