"""Personal data in text: patterns plus a character tagger.

The tagger is a bidirectional LSTM over character classes with a linear-chain CRF
on top, written and trained in numpy from labelled spans. Its training texts also show personal
data in forms that no pattern covers, such as ``name [at] host [dot] com`` or a phone number
without a plus sign, and ordinary numbers in the same places, so it finds what the patterns miss. Long stretches are read in
overlapping windows; their scores are averaged and then decoded in one pass, so a
span never depends on where a window began.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import sample_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = "A-Za-z0-9._%+-"
_DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL = re.compile(rf"(?<![{_LOCAL}])[{_LOCAL}]++{_DOMAIN}")
_EMAIL_HERE = re.compile(rf"[{_LOCAL}]++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Every kind holds a digit, an at sign or a bracketed "at", so text far from one holds no personal data.
ANCHOR = r"[0-9@]|[(\[]at[)\]]"
_ANCHOR = re.compile(ANCHOR)


def luhn_valid(digits: str) -> bool:
    """True when the check digit of a card number is right."""
    values = np.frombuffer(digits.encode(), np.uint8)[::-1].astype(np.int64) - 48
    doubled = values[1::2] * 2
    return int(values[::2].sum() + (doubled - 9 * (doubled > 9)).sum()) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data that has a fixed form, by kind and start."""
    if not _ANCHOR.search(text):
        return []
    spans, at = [], 0
    while match := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        spans.append((0, match.start(), match.end()))
        at = match.end()
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            spans.append((1, match.start(), match.end()))
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == 3 or luhn_valid(digits)):
                spans.append((kind, match.start(), match.end()))
    return spans


_TAGS = 1 + 2 * len(KINDS)  # outside, then first and further characters of each kind
_CLASSES = np.full(256, 2, np.int64)  # 0 beyond the text, 1 white space, 2 other
_CLASSES[[9, 10, 11, 12, 13, 32]] = 1
for _c in range(33, 127):
    _CLASSES[_c] = 3 if chr(_c).islower() else 4 if chr(_c).isupper() else 5 if chr(_c).isdigit() else 0
_CLASSES[_CLASSES == 0] = np.arange(6, 6 + (_CLASSES == 0).sum())
_N_CLASSES = int(_CLASSES.max()) + 1
WINDOW, STEP, MARGIN = 64, 32, 24


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASSES[np.minimum(codes, 255)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Bidirectional LSTM with CRF transitions over fixed windows of character classes."""

    def __init__(self, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "input": rng.normal(0, 0.3, (2, _N_CLASSES, 4 * hidden)),
            "state": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "output": rng.normal(0, 0.2, (2, hidden, _TAGS)),
            "bias": np.zeros(_TAGS),
            "moves": np.zeros((_TAGS, _TAGS)),
        }

    def _states(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of both directions, each in its own reading order, and what training needs."""
        w = self.weights
        both = np.stack([windows, windows[:, ::-1]])
        inputs = np.stack([w["input"][d][both[d]] for d in (0, 1)])
        hidden = w["state"].shape[1]
        h = c = np.zeros((2, len(windows), hidden))
        states, steps = np.empty((*both.shape, hidden)), []
        for t in range(windows.shape[1]):
            gates = inputs[:, :, t] + h @ w["state"]
            keep = _sigmoid(gates[..., : 3 * hidden])
            new = np.tanh(gates[..., 3 * hidden :])
            i, f, o = keep[..., :hidden], keep[..., hidden : 2 * hidden], keep[..., 2 * hidden :]
            before, c = c, f * c + i * new
            steps.append((h, before, i, f, o, new, np.tanh(c)))
            h = o * steps[-1][-1]
            states[:, :, t] = h
        return states, steps

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Score of each tag at each character."""
        states, _ = self._states(windows)
        return self._emit(states)

    def _emit(self, states: np.ndarray) -> np.ndarray:
        out = self.weights["output"]
        return states[0] @ out[0] + states[1][:, ::-1] @ out[1] + self.weights["bias"]

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tag sequences."""
        w, (n, length) = self.weights, windows.shape
        states, steps = self._states(windows)
        emit, moves = self._emit(states), w["moves"]
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = emit[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        d_emit = np.exp(ahead + behind - total)
        pairs = np.exp(
            ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None] - total[..., None]
        ).sum(axis=(0, 1))
        np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
        d_emit[np.arange(n)[:, None], np.arange(length), tags] -= 1
        d_both = np.stack([d_emit, d_emit[:, ::-1]])
        grads = {
            "output": np.einsum("dnth,dntk->dhk", states, d_both),
            "bias": d_emit.sum(axis=(0, 1)),
            "moves": pairs,
            "state": np.zeros_like(w["state"]),
        }
        d_states = d_both @ w["output"].transpose(0, 2, 1)[:, None]
        both = np.stack([windows, windows[:, ::-1]])
        d_inputs = np.empty((*both.shape, w["state"].shape[2]))
        d_h, d_c = 0.0, 0.0
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, new, squashed = steps[t]
            d_h = d_states[:, :, t] + d_h
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_gates = np.concatenate(
                [d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)],
                axis=2,
            )
            grads["state"] += h.transpose(0, 2, 1) @ d_gates
            d_inputs[:, :, t] = d_gates
            d_h, d_c = d_gates @ w["state"].transpose(0, 2, 1), d_c * f
        chosen = np.eye(_N_CLASSES)[both].reshape(2, n * length, -1)
        grads["input"] = chosen.transpose(0, 2, 1) @ d_inputs.reshape(2, n * length, -1)
        return {name: grads[name] / n for name in w}

    def fit(self, windows: np.ndarray, tags: np.ndarray, *, steps: int = 600, batch: int = 64, rate: float = 0.03):
        """Train with Adam on random batches; returns itself."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            for k, g in self.gradients(windows[rows], tags[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * change
        return self

    def spans(self, text: str) -> list[Span]:
        """Tagged spans of a whole text.

        Only the surroundings of digits and at signs are read. Each such stretch is
        covered by overlapping windows, whose scores count more towards their middle.
        """
        found: list[Span] = []
        for start, end in _stretches(text):
            classes = _classes(text[start:end])
            starts = np.arange(0, max(1, len(classes) - STEP), STEP)
            padded = np.zeros(starts[-1] + WINDOW, np.int64)
            padded[: len(classes)] = classes
            scores, weight = np.zeros((len(padded), _TAGS)), np.zeros(len(padded))
            share = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(float)
            for part in range(0, len(starts), 256):
                own = starts[part : part + 256, None] + np.arange(WINDOW)
                np.add.at(scores, own, self.emissions(padded[own]) * share[:, None])
                np.add.at(weight, own.ravel(), np.tile(share, len(own)))
            tags = self._decode(scores[: len(classes)] / weight[: len(classes), None])
            found += [(k, start + a, start + b) for k, a, b in _tagged(tags)]
        return found

    def _decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag sequence over one whole stretch."""
        best, back = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, None] + self.weights["moves"]
            back[t] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[t]
        tags = np.zeros(len(scores), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text within ``MARGIN`` characters of a digit or an at sign."""
    start = end = None
    for match in _ANCHOR.finditer(text):
        if end is None or match.start() - MARGIN > end:
            if end is not None:
                yield start, end
            start = max(0, match.start() - MARGIN)
        end = min(len(text), match.end() + MARGIN)
    if end is not None:
        yield start, end


def _tagged(tags: np.ndarray) -> list[Span]:
    """Spans of a tag sequence; each begins with a first-character tag."""
    spans, begin = [], None
    for at, tag in enumerate([*tags.tolist(), 0]):
        if begin is not None and tag != tags[begin] + 1:
            spans.append(((int(tags[begin]) - 1) // 2, begin, at))
            begin = None
        if tag % 2:
            begin = at
    return spans


def other_form(kind: int, value: str, rng: np.random.Generator) -> str:
    """Personal data of a fixed form, written in one that people use and no pattern covers."""
    if kind == 0:
        at, dot = (("(at)", "(dot)"), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("[at]", "."))[rng.integers(5)]
        local, _, domain = value.partition("@")
        return local + at + domain.replace(".", dot)
    if kind == 1:
        return value.replace(".", ("[.]", "(.)", "[dot]")[rng.integers(3)])
    digits = re.sub("[^0-9]", "", value)
    if kind == 2:
        return "./_"[rng.integers(3)].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    shapes = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "001 {} {} {}", "0{}/{}{}", "1-{}-{}-{}")
    return shapes[rng.integers(len(shapes))].format(area, middle, last)


def ordinary_number(rng: np.random.Generator) -> str:
    """A date, time, amount, version, range or serial number, which a tagger must leave alone."""
    shapes = (
        "20{:02}-{:02}-{:02}", "{:02}.{:02}.20{:02}", "{:02}/{:02}/19{:02}", "{:02}:{:02}:{:02}", "{},{:03},{:03}", "{} {:03} {:03}",
        "{}.{}.{}", "v{}.{}", "{}.{}.", "{}-{}", "19{:02}-20{:02}", "({})", "[{}]", "{}%", "{:08}{:08}", "#{:06}", "{}.{:02} EUR",
    )
    return shapes[rng.integers(len(shapes))].format(*rng.integers(1, 99, 3))


def rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> Iterator[tuple[str, list[Span]]]:
    """Each span's surroundings twice: with the span in another form, and with an ordinary number in its place."""
    for kind, start, end in spans:
        before, after = text[max(0, start - MARGIN) : start], text[end : end + MARGIN]
        value = other_form(kind, text[start:end], rng)
        yield before + value + after, [(kind, len(before), len(before) + len(value))]
        yield before + ordinary_number(rng) + after, []


def _windows(text: str, spans: list[Span]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Character classes and tags of the windows that cover a text's stretches."""
    tags, classes = np.zeros(len(text), np.int64), _classes(text)
    for kind, start, end in spans:
        tags[start], tags[start + 1 : end] = 2 * kind + 1, 2 * kind + 2
    for start, end in _stretches(text):
        for at in range(start, max(start + 1, end - STEP), STEP):
            stop = min(at + WINDOW, end)
            yield tuple(np.pad(values[at:stop], (0, WINDOW - stop + at)) for values in (classes, tags))


def fit(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: Callable[[str], list[Span]] = pattern_spans,
    sample: int = 1500,
    sample_chars: int = 20_000_000,
) -> Tagger:
    """Train a tagger on at most ``sample`` documents with digits or at signs, the first by id hash.

    ``label`` gives the spans of a training text, which are learned as they are and
    :func:`rewritten`. At most ``sample_chars`` characters reach the driver. Without such documents
    the tagger is untrained and finds nothing.
    """
    rows = sample_texts(docs.where(F.col(text).rlike(ANCHOR)), doc_id, text, sample)
    texts, size = [], 0
    for row in rows.toLocalIterator():
        texts.append(row.text)
        size += len(row.text)
        if size >= sample_chars:
            break
    return train(texts, label)


def train(texts: list[str], label: Callable[[str], list[Span]] = pattern_spans) -> Tagger:
    """A tagger trained on whole texts; an untrained one, which finds nothing, if they hold no number or address."""
    rng = np.random.default_rng(2)
    plain, changed = [], []
    for text in texts:
        spans = label(text)
        plain += _windows(text, spans)
        for own in rewritten(text, spans, rng):
            changed += _windows(*own)
    tagger = Tagger()
    if not plain:
        tagger.weights["bias"][0] = 1e6
        return tagger
    changed *= max(1, len(plain) // max(1, len(changed)))  # about as many of both
    windows, tags = (np.stack(part) for part in zip(*plain, *changed, strict=True))
    return tagger.fit(windows, tags)


def all_spans(text: str, tagger: Tagger, *, least: int = 7) -> list[tuple[int, int, int, bool]]:
    """Pattern spans, and tagged spans of ``least`` characters or more that touch none of them.

    A tagged card number must also have a valid check digit.
    """
    known = pattern_spans(text)
    more = [
        (k, a, b)
        for k, a, b in tagger.spans(text)
        if b - a >= least
        and not any(a < e and s < b for _, s, e in known)
        and (k != 2 or luhn_valid(re.sub("[^0-9]", "", text[a:b])))
    ]
    return sorted([(*s, True) for s in known] + [(*s, False) for s in more])


def personal_data(docs: DataFrame, tagger: Tagger, *, text: str = "text") -> Column:
    """Column ``array<struct<kind, start, end, fixed>>`` of the personal data in each text of ``docs``.

    ``kind`` indexes :data:`KINDS`, offsets count characters, ends are exclusive and
    ``fixed`` marks spans found by pattern. Sorted by kind and start. NULL and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    names = ("kind", "start", "end", "fixed")

    @F.arrow_udf("array<struct<kind: int, start: int, end: int, fixed: boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct(list(zip(names, (pa.int32(), pa.int32(), pa.int32(), pa.bool_()), strict=True))))
        for texts in batches:
            found = (all_spans(t or "", shared.value) for t in texts.to_pylist())
            yield pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], kind)

    return find(F.col(text))
