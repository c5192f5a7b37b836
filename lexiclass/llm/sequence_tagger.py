"""A small character tagger in numpy: bidirectional LSTM with CRF transitions.

Windows of characters are tagged in batches. Training follows the gradient of
the CRF likelihood through both LSTM directions with Adam.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 72
OTHER_LETTER, OTHER, SPACE, DIGIT = 1, 2, 3, 4


def _symbol_table() -> np.ndarray:
    table = np.full(0x3000, OTHER_LETTER, np.uint8)
    table[:0xC0] = OTHER
    table[[9, 10, 11, 12, 13, 32, 0xA0]] = SPACE
    table[48:58] = DIGIT
    table[65:91] = table[97:123] = 5 + np.arange(26)
    signs = [c for c in range(33, 127) if not chr(c).isalnum()]
    table[signs] = 31 + np.arange(len(signs))
    return table


SYMBOL_OF = _symbol_table()


def symbols(text: str) -> np.ndarray:
    """One symbol per code point: letters without case, one digit class, each ASCII sign by itself."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return SYMBOL_OF[np.minimum(points, len(SYMBOL_OF) - 1)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SequenceTagger:
    """``ids`` are ``[windows, length]`` symbols, tags have the same shape."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        shape = {"transitions": (tags, tags), "out": (2 * hidden, tags), "out_bias": (tags,)}
        for way in ("ahead", "back"):
            shape |= {f"{way}_in": (SYMBOLS, 4 * hidden), f"{way}_own": (hidden, 4 * hidden)}
        self.weights = {k: (rng.normal(size=s) * 0.2).astype(np.float32) for k, s in shape.items()}

    def _run(self, ids: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states ``[length, windows, hidden]`` and what the gradient needs."""
        n, size = self.hidden, len(ids)
        inputs, own = self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        h = c = np.zeros((size, n), np.float32)
        states, kept = np.empty((ids.shape[1], size, n), np.float32), []
        for t in range(ids.shape[1]):
            z = inputs[ids[:, t]] + h @ own
            gates, new = sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n: 2 * n], gates[:, 2 * n:]
            before, past = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            states[t] = h = o * squashed
            kept.append((i, f, o, new, before, past, squashed))
        return states, kept

    def _back(self, ids: np.ndarray, way: str, kept: list, outer: np.ndarray, grads: dict) -> None:
        """Add the gradient of one direction, given that of its hidden states."""
        own = self.weights[f"{way}_own"]
        into, rec = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(own)
        dh = dc = np.zeros_like(outer[0])
        for t in range(len(kept) - 1, -1, -1):
            i, f, o, new, before, past, squashed = kept[t]
            dh = dh + outer[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)])
            np.add.at(into, ids[:, t], dz)
            rec += past.T @ dz
            dh, dc = dz @ own.T, dc * f
        grads[f"{way}_in"], grads[f"{way}_own"] = into, rec

    def _scores(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept = self._run(ids, "ahead")
        back, kept_back = self._run(ids[:, ::-1], "back")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, kept, kept_back

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood per window and its gradient."""
        scores, both, kept, kept_back = self._scores(ids)
        length, size, n_tags = scores.shape
        moves, gold, rows = self.weights["transitions"], tags.T, np.arange(size)
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = log_sum(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        d_moves = np.zeros_like(moves)
        reached = -total.sum()
        for t in range(length):
            d_scores[t, rows, gold[t]] -= 1
            reached += scores[t, rows, gold[t]].sum()
            if t:
                pair = alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
                d_moves += np.exp(pair).sum(axis=0)
                np.add.at(d_moves, (gold[t - 1], gold[t]), -1)
                reached += moves[gold[t - 1], gold[t]].sum()
        d_scores /= size
        grads = {"transitions": d_moves / size, "out_bias": d_scores.sum(axis=(0, 1)),
                 "out": both.reshape(-1, 2 * self.hidden).T @ d_scores.reshape(-1, n_tags)}
        outer = d_scores @ self.weights["out"].T
        self._back(ids, "ahead", kept, outer[:, :, : self.hidden], grads)
        self._back(ids[:, ::-1], "back", kept_back, outer[::-1, :, self.hidden:], grads)
        return -reached / size, grads

    def fit(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 20, batch: int = 32, rate: float = 0.02,
            seed: int = 5) -> SequenceTagger:
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second, step = {k: np.zeros_like(w) for k, w in self.weights.items()}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(ids))
            for at in range(0, len(ids), batch):
                part, step = order[at: at + batch], step + 1
                _, grads = self.gradient(ids[part], tags[part])
                pace = rate / (1 + epoch / 4)
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[k] -= (pace * move).astype(np.float32)
        return self

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores = self._scores(ids)[0]
        length, size, _ = scores.shape
        moves, best, came = self.weights["transitions"], scores[0], []
        for t in range(1, length):
            options = best[:, :, None] + moves
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[t]
        out, rows = np.empty((length, size), np.uint8), np.arange(size)
        out[-1] = best.argmax(axis=1)
        for t in range(length - 2, -1, -1):
            out[t] = came[t][rows, out[t + 1]]
        return out.T
