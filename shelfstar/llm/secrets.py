"""Secrets in texts: known forms by patterns, all others by a small character network.

Patterns find assignments to telling names, access key ids and long hex
strings.  Every other run of 16 or more characters that could be a credential
and has a digit is a candidate.  A convolutional network looks at its
characters and at those around it, piece by piece if it is long or divided by
``/``, ``=`` or ``.``, and the highest score counts.  It learns from labelled findings; its
output is calibrated on findings held back from training, and the threshold is
the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import text_bytes, text_slices
from shelfstar.llm.words import byte_table, joined, word_spans

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "likely")

CREDENTIAL = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_.=-", high=False)
DIGIT = byte_table(b"0123456789", high=False)
DIVIDER = byte_table(b"/=.", high=False)
SHORTEST = 16
BEFORE, INSIDE, AFTER = 20, 44, 8  # characters that the network sees
TAPS, FILTERS = 5, 24
SIGNS = 96  # printable ASCII, and one for all else

#: Published shapes of credentials: a prefix, the alphabet of the rest and its length.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
SHAPES = (
    ("ghp_", DIGITS + LOWER + LOWER.upper(), 36),
    ("glpat-", DIGITS + LOWER + LOWER.upper() + "_-", 20),
    ("xoxb-", DIGITS + LOWER, 40),
    ("sk_live_", DIGITS + LOWER + LOWER.upper(), 24),
    ("AIza", DIGITS + LOWER + LOWER.upper() + "_-", 35),
    ("npm_", DIGITS + LOWER + LOWER.upper(), 36),
    ("eyJ", DIGITS + LOWER + LOWER.upper() + "_-", 60),
    ("", DIGITS + LOWER + LOWER.upper() + "+/", 40),
    ("", DIGITS + LOWER + LOWER.upper(), 32),
    ("", DIGITS + "abcdef", 24),
)


def known_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Start, place in KINDS and end, in bytes, of what the patterns find, sorted."""
    low, out = text.lower(), []
    if any(name in low for name in NAMES):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def candidates(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end (in bytes of the text) of every candidate."""
    data, starts = joined(texts)
    first, last = word_spans(data, CREDENTIAL)
    first, last = _with_digit(data, first, last)
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], last - starts[text]


def _with_digit(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans that are long enough and have a digit."""
    digits = np.zeros(len(data) + 1, np.int32)
    np.cumsum(DIGIT[data], out=digits[1:])
    good = (last - first >= SHORTEST) & (digits[last] > digits[first])
    return first[good], last[good]


def pieces(
    texts: list[bytes], text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its candidate's place, its start and end in the text, and the characters the network sees.

    Pieces are the candidate and its parts between dividers that could be
    credentials themselves.  What is longer than the network sees is read in
    several steps that overlap by half.
    """
    data, starts = joined(texts)
    first, last = start + starts[text], end + starts[text]
    inner, stop = _with_digit(data, *word_spans(data, CREDENTIAL & ~DIVIDER))
    whole = np.searchsorted(first, inner, side="right") - 1
    new = (inner > first[whole]) | (stop < last[whole]) if len(first) else np.zeros(0, bool)
    own = np.concatenate([np.arange(len(first)), whole[new]])
    first, last = np.concatenate([first, inner[new]]), np.concatenate([last, stop[new]])
    half = INSIDE // 2
    steps = 1 + np.maximum(0, -(-(last - first - INSIDE) // half))
    number = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    own, last = np.repeat(own, steps), np.repeat(last, steps)
    first = np.repeat(first, steps) + number * half
    order = np.argsort(own, kind="stable")
    own, first, last = own[order], first[order], last[order]
    shift = starts[text[own]]
    return own, first - shift, np.minimum(first + INSIDE, last) - shift, _windows(data, first, last)


def _windows(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The signs before, in and after each span; 0 where there is none."""
    signs = np.where((data >= 32) & (data < 127), data.astype(np.int16) - 31, 0).astype(np.uint8)

    def cut(at, valid):
        return np.where(valid & (at >= 0) & (at < len(data)), signs[np.clip(at, 0, max(len(data) - 1, 0))], 0)

    before = first[:, None] + np.arange(-BEFORE, 0)
    inside = first[:, None] + np.arange(INSIDE)
    after = last[:, None] + np.arange(AFTER)
    return np.concatenate([cut(before, True), cut(inside, inside < last[:, None]), cut(after, True)], axis=1)


@dataclass
class Network:
    """One convolution over one-hot characters, the highest output in each of three parts, and a logistic unit."""

    taps: np.ndarray  # (TAPS, SIGNS, FILTERS)
    lift: np.ndarray
    out: np.ndarray
    bias: float
    slope: float = 1.0  # the calibration's slope and shift
    shift: float = 0.0
    threshold: float = 0.5

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest outputs, and where each one stands."""
        width = windows.shape[1] - TAPS + 1
        found = sum(self.taps[k][windows[:, k : k + width]] for k in range(TAPS)) + self.lift
        parts = (0, BEFORE - 2), (BEFORE - 2, BEFORE + INSIDE - 2), (BEFORE + INSIDE - 2, width)
        where = np.stack([found[:, a:b].argmax(axis=1) + a for a, b in parts], axis=1)
        return np.maximum(np.take_along_axis(found, where, axis=1), 0).reshape(len(windows), -1), where

    def scores(self, windows: np.ndarray) -> np.ndarray:
        found = [self.pooled(windows[i : i + 2048])[0] @ self.out for i in range(0, len(windows), 2048)]
        raw = np.concatenate([*found, np.empty(0)]) + self.bias
        return 1 / (1 + np.exp(-(self.slope * raw + self.shift)))


def fit(windows: np.ndarray, labels: np.ndarray, recall: float, passes: int = 12, seed: int = 3) -> Network:
    """A network trained on four fifths of the findings, calibrated and given its threshold on the others."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    held, order = order[::5], np.setdiff1d(order, order[::5])
    net = Network(
        draw.normal(0, 0.1, (TAPS, SIGNS, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.1, 3 * FILTERS), 0.0
    )
    weights = [net.taps, net.lift, net.out]
    past = [np.full_like(w, 1e-4) for w in weights]
    for _ in range(passes):
        for batch in np.array_split(draw.permutation(order), -(-len(order) // 64)):
            x, highest = windows[batch], net.pooled(windows[batch])
            top, where = highest
            wrong = (1 / (1 + np.exp(-(top @ net.out + net.bias))) - labels[batch]) / len(batch)
            back = (wrong[:, None] * net.out * (top > 0)).reshape(len(batch), 3, FILTERS)
            slopes = [np.zeros_like(net.taps), back.sum(axis=(0, 1)), wrong @ top]
            for k in range(TAPS):
                sign = np.take_along_axis(x[:, :, None], where + k, axis=1)
                np.add.at(slopes[0][k], (sign, np.arange(FILTERS)), back)
            for weight, slope, squares in zip(weights, slopes, past):
                squares += slope**2
                weight -= 0.05 * slope / np.sqrt(squares)
            net.bias -= 0.05 * float(wrong.sum())
    raw, truth = np.log(1 / (1 / np.clip(net.scores(windows[held]), 1e-9, 1 - 1e-9) - 1)), labels[held]
    for _ in range(2000):  # Platt's calibration; both gradients are means over the held-back findings
        miss = 1 / (1 + np.exp(-(net.slope * raw + net.shift))) - truth
        net.slope -= 0.01 * float((miss * raw).mean())
        net.shift -= 0.1 * float(miss.mean())
    found = net.scores(windows[held])[truth == 1]
    net.threshold = float(np.quantile(found, 1 - recall, method="lower")) if len(found) else 1.0
    return net


def shaped_examples(count: int, backgrounds: list[bytes], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of made-up credentials of the published shapes, and of plain identifiers, set in other texts."""
    draw, texts, labels = np.random.default_rng(seed), [], []
    words = ["user", "order", "item", "page", "build", "report", "index", "image", "draft", "version", "main", "test"]
    for i in range(count):
        if i % 2:
            prefix, alphabet, length = SHAPES[draw.integers(len(SHAPES))]
            value = prefix + "".join(draw.choice(list(alphabet), length)) + "7"
        else:
            value = draw.choice(list("_-./")).join([*draw.choice(words, draw.integers(3, 6)), str(draw.integers(1, 10**6))])
        around = backgrounds[draw.integers(len(backgrounds))] if backgrounds else b""
        cut = around.find(b" ", int(draw.integers(len(around) + 1))) + 1
        path = "/".join(draw.choice(words, draw.integers(2, 6)))
        mark = draw.choice(["", "", "key: ", "id=", '"', "(", f"https://{path}/", f"{path.replace('/', '.')}="])
        texts.append((around[max(0, cut - 40) : cut] + f"{mark}{value}".encode(), value, around[cut : cut + 20]))
        labels.append(i % 2)
    data, starts = joined([a + b" " + b for a, _, b in texts])
    last = starts[:-1] + np.array([len(a) for a, _, _ in texts])
    return _windows(data, last - np.array([len(v) for _, v, _ in texts]), last), np.array(labels)


def learn(docs: DataFrame, recall: float = 0.95, most: int = 4000) -> Network:
    """A network from labelled findings: candidates in ``docs`` and examples of the published shapes.

    A piece of a candidate in the documents counts as a secret if the patterns confirm it.
    About ``most`` documents are read for them, chosen by their doc_id's hash;
    the driver gets at most ``most`` windows of 72 bytes each.
    """
    share = most / max(docs.count(), most)

    def describe(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            texts = text_bytes(batch)
            text, start, end = candidates(texts)
            own, start, end, windows = pieces(texts, text, start, end)
            known = _touched([known_spans(t) for t in texts], text[own], start, end)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w in windows], pa.binary()), pa.array(known.astype(np.int32))],
                ["window", "label"],
            )

    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    found = chosen.mapInArrow(describe, "window binary, label int").distinct()
    rows = found.orderBy(F.xxhash64("window"), "window", "label").limit(most).toArrow()
    width = BEFORE + INSIDE + AFTER
    own = np.frombuffer(b"".join(rows["window"].to_pylist()), np.uint8).reshape(-1, width)
    signs = [(w[:BEFORE] + np.uint8(31)).tobytes().replace(b"\x1f", b"\n") for w in own]
    made, labels = shaped_examples(most // 2, signs)
    return fit(np.concatenate([own, made]), np.concatenate([rows["label"].to_numpy(), labels]), recall)


def _touched(known: list[list[tuple[int, int, int]]], text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each candidate, sorted by text, whether one of its text's known spans (sorted) overlaps it."""
    out = np.zeros(len(text), bool)
    upto = np.searchsorted(text, np.arange(len(known) + 1))
    for spans, a, b in zip(known, upto[:-1], upto[1:]):
        if spans and b > a:
            first, _, last = np.array(spans).T
            # Of the spans that start before the candidate's end, the one that reaches furthest.
            reach = np.concatenate([[-1], np.maximum.accumulate(last)])
            out[a:b] = reach[np.searchsorted(first, end[a:b])] > start[a:b]
    return out


def find_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, secrets)`` for each row of ``docs``.

    ``secrets`` lists ``(kind, start, end, score)`` by start and then by the
    order of KINDS, in characters of the text, the end exclusive.  What the
    patterns find has score 1; the network adds candidates that no such span
    touches.  A missing or empty text has none.
    """
    kind = dict(docs.dtypes)["doc_id"]
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            texts = text_bytes(batch)
            known = [known_spans(t) for t in texts]
            text, start, end = candidates(texts)
            own, _, _, windows = pieces(texts, text, start, end)
            scores = np.zeros(len(text))
            np.maximum.at(scores, own, network.scores(windows))
            new = (scores >= network.threshold) & ~_touched(known, text, start, end)
            spans = [[(*span, 1.0) for span in own] for own in known]
            for i, *span in zip(text[new], start[new].tolist(), end[new].tolist(), scores[new].tolist()):
                spans[i].append((span[0], 3, *span[1:]))
            found = [_in_characters(t, sorted(own)) for t, own in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    fields = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, secrets {fields}")


def _in_characters(text: bytes, spans: list[tuple[int, int, int, float]]) -> list[dict]:
    """The spans with their places counted in characters instead of bytes."""
    if not spans:
        return []
    # Every byte but the later ones of a character, 10xxxxxx, begins one.
    upto = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"kind": KINDS[k], "start": int(upto[a]), "end": int(upto[b]), "score": score} for a, k, b, score in spans]


def span_list(secrets: str, kinds: tuple[str, ...] = KINDS):
    """The column's spans of these kinds as text: ``kind:start:end``, joined by commas."""
    own = F.filter(F.col(secrets), lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
