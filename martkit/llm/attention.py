"""A small causal self-attention model over token ids, trained and run in numpy.

Every token attends to all earlier ones of its text. Attention is linear: what a
block of ``STEP`` tokens leaves to later ones is a sum of products of keys and
values, so a text costs time in proportion to its length.

The context decides how likely each of ``KINDS`` kinds of token comes next. Every
token has a profile, its share of each kind, so every token's probability depends
on the context, and the probabilities of all tokens add up to 1.
"""

from __future__ import annotations

import numpy as np

STEP, WIDTH, KINDS = 32, 16, 32
#: Blocks in a passage to learn from, and in a step of learning.
PASSAGE, BATCH, RATE = 16, 256, 0.03
SCORED_BLOCKS = 256
#: Scores of kinds are cut off here, far above any that occur, so that no sum overflows.
LARGEST = np.float32(60)
#: Part of a token's probability that no context takes away.
LEAST = np.float32(0.02)
#: Occurrences that a token's profile is the average of; later ones replace earlier ones.
AVERAGED = 500

CAUSAL = np.tril(np.ones((STEP, STEP), np.float32))
ONES = np.ones((KINDS, 1), np.float32)


def blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, targets, each block's first block of its text, places of the real
    tokens) with all texts padded to whole blocks."""
    sizes = np.array([len(t) - 1 for t in texts])
    counts = -(-sizes // STEP)
    starts = np.cumsum(counts) - counts
    places = np.arange(sizes.sum()) + np.repeat(starts * STEP - (np.cumsum(sizes) - sizes), sizes)
    out = np.zeros((2, counts.sum() * STEP), np.int64)
    out[0, places] = np.concatenate([t[:-1] for t in texts])
    out[1, places] = np.concatenate([t[1:] for t in texts])
    return *out.reshape(2, -1, STEP), np.repeat(starts, counts), places


def summed(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(different numbers in ``at``, how often each occurs, sums of its rows of ``values``)."""
    order = np.argsort(at)
    ordered = at[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.diff(starts, append=len(at)), np.add.reduceat(values[order], starts)


class Attention:
    """``counts``: how often each token id occurs in the training texts.

    ``learn`` may run on copies in many places; the mean of their ``vector`` is
    then loaded into all for the next turn."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        vocabulary = len(counts)
        self.frequency = (counts + 0.1) / (counts + 0.1).sum()
        scale = WIDTH**-0.5
        # Kinds begin as random parts of the frequent tokens; rare tokens have an even share of all.
        profile = np.exp(rng.normal(0, 1, (vocabulary, KINDS)) * (self.frequency > 1e-5)[:, None])
        weights = {
            "embedding": rng.normal(0, 0.3, (vocabulary, WIDTH)),
            "parts": rng.normal(0, scale, (WIDTH, 3 * WIDTH)),
            "out": rng.normal(0, scale, (WIDTH, KINDS)),
            "bias": np.zeros(KINDS),
            "profile": profile / profile.sum(axis=1, keepdims=True),
            "seen": np.full(vocabulary, 2.0),
        }
        self.weights = {k: v.astype(np.float32) for k, v in weights.items()}
        self.step, self.moments = 0, None
        self._finish()

    def _finish(self) -> None:
        """What follows from the weights: the size of each kind; tables for scoring are made when needed."""
        self.sizes = self.frequency @ self.weights["profile"]
        self.tables = None

    @property
    def vector(self) -> np.ndarray:
        """All weights, one after another."""
        return np.concatenate([v.ravel() for v in self.weights.values()])

    def load(self, vector: np.ndarray) -> None:
        """Take over the weights of a ``vector``."""
        at = 0
        for k, v in self.weights.items():
            self.weights[k] = vector[at : at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size
        self._finish()

    def _parts(self, embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, keys and values, with a 1 after each value. Queries and keys are
        positive: x + 1 above zero, exp(x) below."""
        x = embedded @ self.weights["parts"]
        both = np.minimum(x[:, : 2 * WIDTH], 0)
        np.exp(both, out=both)
        both += np.maximum(x[:, : 2 * WIDTH], 0)
        v = np.ones((len(x), WIDTH + 1), np.float32)
        v[:, :WIDTH] = x[:, 2 * WIDTH :]
        return both[:, :WIDTH], both[:, WIDTH:], v

    def _attend(self, q: np.ndarray, k: np.ndarray, v: np.ndarray, starts: np.ndarray, earlier: np.ndarray | float = 0.0):
        """Attention of successive blocks. ``starts``: the block that each one's context
        begins with, -1 if with what ``earlier`` blocks left."""
        left = np.zeros((len(q) + 2, WIDTH, WIDTH + 1), np.float32)
        left[1] = earlier
        np.matmul(k.transpose(0, 2, 1), v, out=left[2:])
        np.cumsum(left, axis=0, out=left)
        context = left[1:-1] - left[starts + 1]
        scores = q @ k.transpose(0, 2, 1)
        scores *= CAUSAL
        total = scores @ v
        total += q @ context
        return context, scores, total[..., WIDTH:], total[..., :WIDTH] / total[..., WIDTH:], left[-1] - left[starts[-1] + 1]

    def _kinds(self, hidden: np.ndarray) -> np.ndarray:
        """Probability of each kind of token after each context."""
        p = hidden.reshape(-1, WIDTH) @ self.weights["out"]
        p += self.weights["bias"]
        np.clip(p, -LARGEST, LARGEST, out=p)
        np.exp(p, out=p)
        p /= p @ ONES
        return p

    def _gradients(self, x: np.ndarray, y: np.ndarray, starts: np.ndarray, real: np.ndarray):
        """(gradients of the mean cross-entropy, those of the embeddings of ``x``,
        how much each target belongs to each kind)."""
        w = self.weights
        e = np.take(w["embedding"], x.ravel(), axis=0)
        q, k, v = (part.reshape(*x.shape, -1) for part in self._parts(e))
        context, scores, total, mean, _ = self._attend(q, k, v, starts)
        hidden = mean.reshape(e.shape) + e
        p = self._kinds(hidden)
        belongs = np.take(w["profile"], y.ravel(), axis=0)
        belongs *= p
        belongs /= self.sizes.astype(np.float32)
        belongs /= belongs @ ONES + np.float32(1e-30)
        p -= belongs
        p *= (real / max(real.sum(), 1)).astype(np.float32).reshape(-1, 1)
        grads = {"out": hidden.T @ p, "bias": p.sum(axis=0)}
        de = p @ w["out"].T
        dt = np.empty_like(v)
        np.divide(de.reshape(mean.shape), total, out=dt[..., :WIDTH])
        dt[..., WIDTH] = -np.einsum("ijk,ijk->ij", dt[..., :WIDTH], mean)
        ds = dt @ v.transpose(0, 2, 1)
        ds *= CAUSAL
        # Each block's sum serves all later blocks of its passage.
        later = np.cumsum(q.transpose(0, 2, 1) @ dt, axis=0)
        later = later[np.searchsorted(starts, starts, side="right") - 1] - later
        d = np.empty((*x.shape, 3 * WIDTH), np.float32)
        dq, dk, dv = d[..., :WIDTH], d[..., WIDTH : 2 * WIDTH], d[..., 2 * WIDTH :]
        np.add(ds @ k, dt @ context.transpose(0, 2, 1), out=dq)
        np.add(ds.transpose(0, 2, 1) @ q, v @ later.transpose(0, 2, 1), out=dk)
        np.add(scores.transpose(0, 2, 1) @ dt[..., :WIDTH], k @ later[..., :WIDTH], out=dv)
        dq *= np.minimum(q, 1)
        dk *= np.minimum(k, 1)
        d = d.reshape(-1, 3 * WIDTH)
        grads["parts"] = e.T @ d
        de += d @ w["parts"].T
        return grads, de, belongs

    def learn(self, texts: list[np.ndarray], rate: float = RATE, passes: int = 1, seed: int = 0) -> None:
        """Every passage of every text is learned from ``passes`` times: weights by Adam
        on the cross-entropy of the next token, profiles as averages over occurrences."""
        x, y, first, places = blocks(texts)
        real = np.zeros(x.size, bool)
        real[places] = True
        real = real.reshape(x.shape)
        w, rng = self.weights, np.random.default_rng(seed)
        moments = self.moments = self.moments or {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items() if k not in ("profile", "seen")}
        heads = np.flatnonzero((np.arange(len(x)) - first) % PASSAGE == 0)
        lengths = np.diff(heads, append=len(x))
        for _ in range(passes):
            dealt = rng.permutation(len(heads))
            begins = np.cumsum(lengths[dealt]) - lengths[dealt]
            start = np.repeat(begins, lengths[dealt])
            order = np.arange(len(x)) - start + np.repeat(heads[dealt], lengths[dealt])
            for a in range(0, len(x), BATCH):
                self.step += 1
                at = order[a : a + BATCH]
                grads, de, belongs = self._gradients(x[at], y[at], np.maximum(start[a : a + BATCH] - a, 0), real[at])
                some = real[at].ravel()
                now = np.float32(rate * (1 - 0.99**self.step) ** 0.5 / (1 - 0.9**self.step))
                rows, _, grads["embedding"] = summed(x[at].ravel()[some], de[some])
                for name, g in grads.items():
                    of = rows if name == "embedding" else slice(None)
                    m, s = (moment[of] for moment in moments[name])
                    m = m + 0.1 * (g - m)
                    s = s + 0.01 * (g * g - s)
                    moments[name][0][of], moments[name][1][of] = m, s
                    w[name][of] -= now * m / (np.sqrt(s) + np.float32(1e-8))
                self._average(*summed(y[at].ravel()[some], belongs[some]))
        self._finish()

    def _average(self, tokens: np.ndarray, n: np.ndarray, belongs: np.ndarray) -> None:
        """Take new occurrences of ``tokens`` into their profiles."""
        profile, seen = self.weights["profile"], self.weights["seen"]
        before, all_seen = profile[tokens], seen[tokens] + n
        change = (belongs - n[:, None] * before) / all_seen[:, None]
        profile[tokens] = before + change
        seen[tokens] = np.minimum(all_seen, AVERAGED)
        self.sizes += self.frequency[tokens] @ change

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each token but the first of every text, one after another."""
        x, y, first, places = blocks(texts)
        out = np.empty(x.shape, np.float32)
        if self.tables is None:
            embedded, shares = self.weights["embedding"], (self.weights["profile"] / self.sizes).astype(np.float32)
            self.tables = [np.ascontiguousarray(t) for t in (*self._parts(embedded), embedded, shares)]
        *tables, shares = self.tables
        earlier: np.ndarray | float = 0.0
        for a in range(0, len(x), SCORED_BLOCKS):
            part = slice(a, a + SCORED_BLOCKS)
            starts = np.maximum(first[part] - a, -1)
            q, k, v, e = (np.take(table, x[part], axis=0) for table in tables)
            *_, mean, earlier = self._attend(q, k, v, starts, earlier)
            times = np.einsum("ij,ij->i", self._kinds(e + mean), np.take(shares, y[part].ravel(), axis=0))
            out[part] = np.log(LEAST + (1 - LEAST) * times).reshape(-1, STEP)
        return out.ravel()[places] + np.log(self.frequency)[np.concatenate([t[1:] for t in texts])]
