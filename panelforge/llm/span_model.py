"""A bidirectional LSTM over characters with CRF transitions, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_N_CHARS = 98  # padding, other characters, line ends and printable ASCII
_SHORT = 4096  # characters of a text that is decoded together with others


@dataclass(frozen=True)
class SpanSettings:
    """``window`` characters are read at a time, ``overlap`` of them shared with the next window."""

    window: int = 64
    overlap: int = 32
    context: int = 12
    hidden: int = 16
    steps: int = 300
    batch: int = 48
    rate: float = 0.02
    seed: int = 5


def _ids(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((code >= 32) & (code < 127), code - 29, np.where(code == 10, 2, 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(ids: np.ndarray, table: np.ndarray, hold: np.ndarray) -> tuple[np.ndarray, list]:
    """States of all steps; ``table`` gives a character's gate inputs, ``hold`` those of the last state."""
    n, steps = ids.shape
    size = hold.shape[0]
    h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
    out, seen = np.empty((steps, n, size), np.float32), []
    for t in range(steps):
        gates = table[ids[:, t]] + h @ hold
        i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        g = np.tanh(gates[:, 3 * size :])
        seen.append((i, f, o, g, c, h))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
    return out, seen


def _lstm_gradient(ids, hold, seen, out_gradient):
    """Gradients of ``table`` and ``hold``."""
    by_step = []
    hold_gradient = np.zeros_like(hold)
    dh = dc = np.zeros_like(seen[0][4])
    for t in range(len(seen) - 1, -1, -1):
        i, f, o, g, c, h = seen[t]
        bent = np.tanh(f * c + i * g)
        dh = dh + out_gradient[t]
        dc = dc + dh * o * (1 - bent**2)
        d = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        by_step.append(d)
        hold_gradient += h.T @ d
        dh, dc = d @ hold.T, dc * f
    shown = (np.arange(_N_CHARS)[:, None] == ids[:, ::-1].T.ravel()).astype(np.float32)
    return shown @ np.concatenate(by_step), hold_gradient


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_gradient(score: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood by tag scores (steps, n, tags) and transitions."""
    steps, n, _ = score.shape
    ahead, back = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, steps):
        ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(move + (score[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    by_score = np.exp(ahead + back - total[:, None])
    by_move = np.exp(ahead[:-1, :, :, None] + move + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
    rows = np.arange(n)
    for t in range(steps):
        by_score[t, rows, tags[:, t]] -= 1
        if t:
            np.subtract.at(by_move, (tags[:, t - 1], tags[:, t]), 1)
    return by_score / n, by_move / n


def _allowed(n_tags: int) -> np.ndarray:
    """A further character of a kind follows only its first or another further one."""
    cost = np.zeros((n_tags, n_tags), np.float32)
    for inner in range(2, n_tags, 2):
        cost[[t for t in range(n_tags) if t not in (inner - 1, inner)], inner] = -1e4
    return cost


@dataclass(frozen=True)
class SpanModel:
    """Weights by name; tag 0 is outside, 2k+1 begins and 2k+2 continues a span of kind k."""

    weights: dict[str, np.ndarray]
    settings: SpanSettings

    def tag_scores(self, ids: np.ndarray) -> np.ndarray:
        """Scores (steps, windows, tags) of windows of character ids."""
        w = self.weights
        ahead, _ = _lstm(ids, w["table_a"], w["hold_a"])
        back, _ = _lstm(ids[:, ::-1], w["table_b"], w["hold_b"])
        return np.concatenate([ahead, back[::-1]], axis=2) @ w["out"] + w["bias"]

    def decode(self, texts: Sequence[str], at_once: int = 512) -> Iterator[list[tuple[int, int, int]]]:
        """(kind, start, end) of the spans in each text.

        Texts are read in overlapping windows.  A character takes its scores
        from the window that shows most around it, and one best path through
        the whole text then settles all spans together.  Short texts go
        through together; a long one goes alone and piece by piece, which
        takes some ten bytes for each of its characters.
        """
        short: list[np.ndarray] = []
        for text in texts:
            if len(text) > _SHORT or len(short) == at_once:
                yield from self._short_spans(short)
                short = []
            if len(text) > _SHORT:
                yield _spans(self._best_tags(self._pieces(text, at_once))[0])
            else:
                short.append(_ids(text))
        yield from self._short_spans(short)

    def _short_spans(self, group: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
        """Spans of short texts, of which those of about equal length are settled together; padding lies outside of spans."""
        result: list[list[tuple[int, int, int]]] = [[] for _ in group]
        order = sorted((i for i, x in enumerate(group) if len(x)), key=lambda i: len(group[i]))
        for k in range(0, len(order), 64):
            part = order[k : k + 64]
            padded = np.full((len(group[part[-1]]), len(part), len(self.weights["bias"])), -1e4, np.float32)
            padded[:, :, 0] = 0
            for row, scores in enumerate(self._scores([group[i] for i in part])):
                padded[: len(scores), row] = scores
            for i, tags in zip(part, self._best_tags([padded]), strict=True):
                result[i] = _spans(tags[: len(group[i])])
        return result

    def _scores(self, group: list[np.ndarray], at_once: int = 512) -> list[np.ndarray]:
        """Scores (characters, tags) of whole texts."""
        size, step = self.settings.window, self.settings.window - self.settings.overlap
        cuts = [(i, a) for i, x in enumerate(group) for a in range(0, max(len(x) - self.settings.overlap, 1), step)]
        scores = [np.zeros((len(x), len(self.weights["bias"])), np.float32) for x in group]
        for k in range(0, len(cuts), at_once):
            part = cuts[k : k + at_once]
            ids = np.zeros((len(part), size), np.int64)
            for row, (i, a) in enumerate(part):
                piece = group[i][a : a + size]
                ids[row, : len(piece)] = piece
            found = self.tag_scores(ids)
            for row, (i, a) in enumerate(part):
                skip = self.settings.overlap // 2 if a else 0
                scores[i][a + skip : a + size] = found[skip : len(group[i]) - a, row]
        return scores

    def _pieces(self, text: str, windows: int) -> Iterator[np.ndarray]:
        """Scores of a long text, one piece after another, equal to those of the whole text at once."""
        step = self.settings.window - self.settings.overlap
        length, margin = windows * step, self.settings.window
        for start in range(0, len(text), length):
            # Pieces start where a window does, and take in the windows that reach over their ends.
            first = max(0, start - -(-margin // step) * step)
            scores = self._scores([_ids(text[first : start + length + margin])])[0]
            yield scores[start - first : start - first + length, None]

    def _best_tags(self, pieces: Iterable[np.ndarray]) -> np.ndarray:
        """Tags (texts, characters) of the best path through scores that come in pieces (characters, texts, tags)."""
        move = self.weights["move"] + _allowed(len(self.weights["bias"]))
        inner = np.where(np.arange(len(move)) % 2 + (np.arange(len(move)) == 0), 0, -1e4).astype(np.float32)
        best, came = None, []
        for piece in pieces:
            back = np.zeros(piece.shape, np.int8)
            for t, score in enumerate(piece):
                if best is None:
                    best = score + inner  # no text starts within a span
                    continue
                ways = best[:, :, None] + move
                back[t] = ways.argmax(1)
                best = ways.max(1) + score
            # Only differences count, and small numbers keep their precision.
            best = best - best.max(1, keepdims=True)
            came.append(back)
        rows = np.arange(len(best))
        tag = best.argmax(1)
        tags = np.empty((len(best), sum(map(len, came))), np.int8)
        at = tags.shape[1]
        for back in reversed(came):
            for step in back[::-1]:
                at -= 1
                tags[:, at] = tag
                tag = step[rows, tag]
        return tags


def _spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    out = []
    for start in np.flatnonzero(tags % 2 == 1):
        end = start + 1
        while end < len(tags) and tags[end] == tags[start] + 1:
            end += 1
        out.append((int(tags[start]) // 2, int(start), int(end)))
    return out


def train_span_model(windows: Sequence[tuple[str, str]], n_tags: int, settings: SpanSettings = SpanSettings()) -> SpanModel:
    """Fit the model to windows of text with one tag digit per character.

    Half of each batch are windows with a span, as far as there are any.
    Without windows the model finds nothing.
    """
    rng = np.random.default_rng(settings.seed)
    size = settings.hidden
    normal = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    w = {
        "table_a": normal(_N_CHARS, 4 * size), "hold_a": normal(size, 4 * size),
        "table_b": normal(_N_CHARS, 4 * size), "hold_b": normal(size, 4 * size),
        "out": normal(2 * size, n_tags), "bias": np.zeros(n_tags, np.float32), "move": np.zeros((n_tags, n_tags), np.float32),
    }
    w["bias"][0] = 3
    model = SpanModel(w, settings)
    ids = np.zeros((len(windows), settings.window), np.int64)
    tags = np.zeros((len(windows), settings.window), np.int64)
    for row, (text, tag) in enumerate(windows):
        ids[row, : len(text)], tags[row, : len(tag)] = _ids(text), [int(x) for x in tag]
    some, none = np.flatnonzero(tags.any(axis=1)), np.flatnonzero(~tags.any(axis=1))
    if not len(some):
        return model
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, settings.steps + 1):
        pick = np.concatenate([rng.choice(x, settings.batch // 2) for x in (some, none) if len(x)])
        x, y = ids[pick], tags[pick]
        ahead, seen_a = _lstm(x, w["table_a"], w["hold_a"])
        back, seen_b = _lstm(x[:, ::-1], w["table_b"], w["hold_b"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        by_score, by_move = _crf_gradient(both @ w["out"] + w["bias"], w["move"] + _allowed(n_tags), y)
        by_both = by_score @ w["out"].T
        g = {"out": np.einsum("tnh,tnk->hk", both, by_score), "bias": by_score.sum((0, 1)), "move": by_move}
        g["table_a"], g["hold_a"] = _lstm_gradient(x, w["hold_a"], seen_a, by_both[:, :, :size])
        g["table_b"], g["hold_b"] = _lstm_gradient(x[:, ::-1], w["hold_b"], seen_b, by_both[::-1, :, size:])
        rate = settings.rate * min(1, 2 * (1 - step / (settings.steps + 1)))
        for k, v in g.items():
            v = np.clip(v, -1, 1)
            first[k] = 0.9 * first[k] + 0.1 * v
            second[k] = 0.99 * second[k] + 0.01 * v**2
            w[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model
