"""Language identification by character models with interpolated Kneser-Ney smoothing.

A text is read as lower-case letters with one mark for each run of anything
else.  ``a`` to ``z`` have a symbol each, all other letters share 36 symbols by
a hash, and so any four symbols are a 24-bit number.  For each length of
n-gram a model keeps one sorted array of these numbers and, beside it, the
terms of every language.  A text gets the language whose model encodes it in
the fewest nats for each symbol, and is rejected if even that is more than
nearly all texts of the language and of its length need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import small_batches, text_slices

ORDER = 4
BITS = 6
OTHER_LETTERS = 36
DISCOUNT = 0.75
UNDETERMINED = "und"
#: Symbols beyond which more text makes a verdict no surer.
SURE = 200
#: Limits hold for texts from one of these numbers of symbols up to the next; shorter ones are not rejected.
LENGTHS = np.array([8, 16, 32, 64, 128, 256])
#: Texts held back from which a language's own limit is sure enough.
ENOUGH = 200


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point: 0 for what is no letter, 1 to 26 for a to z, then shared ones."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()], np.uint64)
    shared = letters * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    table[letters] = 27 + (shared % np.uint64(OTHER_LETTERS)).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def symbols_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, a 0 before each text and its words, and where each text starts (and the end)."""
    strings = pc.fill_null(pc.utf8_lower(texts), "").to_pylist()
    points = np.frombuffer("\n".join(["", *strings, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = _symbols()[points]
    starts = np.cumsum([0, *(len(s) + 1 for s in strings)])
    # Of a run of zeros the first stays, and the one before each text.
    keep = found > 0
    keep[1:] |= found[:-1] > 0
    keep[starts[:-1]] = True
    keep[-1] = False
    upto = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], upto[starts]


def _grams(found: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each symbol, as a number; before the first symbol stand zeros."""
    out = found.astype(np.uint32)
    for back in range(1, order):
        out[back:] |= found[:-back].astype(np.uint32) << np.uint32(BITS * back)
    return out


def _letter_counts(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(found > 0)])
    return np.diff(letters[starts])


@dataclass
class Model:
    """``seen[n]`` and ``left[n]``: sorted n-grams and contexts, each with a row of terms by language."""

    languages: list[str]
    seen: list[tuple[np.ndarray, np.ndarray]]
    left: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray  # by language and place in LENGTHS: the most nats for each symbol of an accepted text

    def nats(self, grams: np.ndarray) -> np.ndarray:
        """For each ORDER-gram and language, minus the log probability of its last symbol after the others."""
        chance = np.full((len(grams), len(self.languages)), 1 / (27 + OTHER_LETTERS))
        for n in range(1, ORDER + 1):
            gram = grams & np.uint32((1 << BITS * n) - 1)
            chance = _terms(self.left[n - 1], gram >> np.uint32(BITS), 1.0) * chance + _terms(self.seen[n - 1], gram, 0.0)
        return -np.log(chance)

    def cross_entropy(self, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text and language the mean nats for each symbol."""
        grams = _grams(found, ORDER)
        different = np.unique(grams)
        cost = self.nats(different).T.astype(np.float32)
        at = np.searchsorted(different, grams)
        lengths = np.diff(starts)
        out = np.zeros((len(lengths), len(cost)))
        for k, column in enumerate(cost):
            out[:, k] = np.add.reduceat(column[at], starts[:-1], dtype=np.float64) if len(lengths) else 0
        return out / np.maximum(lengths, 1)[:, None]

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the place of its language (-1: no letter), a score from 0 to 1, and whether it is accepted."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), bool)
        found, starts = symbols_of(texts)
        nats, lengths = self.cross_entropy(found, starts), np.minimum(np.diff(starts), SURE)
        best, least = nats.argmin(axis=1), nats.min(axis=1)
        score = 1 / np.exp(lengths[:, None] * (least[:, None] - nats)).sum(axis=1)
        none = _letter_counts(found, starts) == 0
        size = np.searchsorted(LENGTHS, np.diff(starts), side="right") - 1
        fits = ~none & ((size < 0) | (least <= self.limits[best, size]))
        return np.where(none, -1, best), np.where(none, 0.0, score), fits


def _terms(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    known, rows = table
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where((known[place] == keys)[:, None], rows[place], missing)


def fit(languages: list[str], places: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> Model:
    """The model from counted ORDER-grams: ``counts[i]`` times ``grams[i]`` in the language ``places[i]``."""
    width = len(languages)
    seen, left = [None] * ORDER, [None] * ORDER
    for n in range(ORDER, 0, -1):
        known, row = np.unique(grams, return_inverse=True)
        table = np.zeros((len(known), width))
        np.add.at(table, (row, places), counts)
        contexts, row = np.unique(known >> np.uint32(BITS), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), width))
        np.add.at(total, row, table)
        np.add.at(kinds, row, table > 0)
        total = np.maximum(total, 1e-300)
        seen[n - 1] = (known, np.maximum(table - DISCOUNT, 0) / total[row])
        left[n - 1] = (contexts, np.where(kinds > 0, DISCOUNT * kinds / total, 1.0))
        # A shorter n-gram counts once for each symbol that stands before it.
        at, places = np.nonzero(table)
        grams, counts = known[at] & np.uint32((1 << BITS * (n - 1)) - 1), np.ones(len(at))
    return Model(languages, seen, left, np.full((width, len(LENGTHS)), np.inf))


def limits(place: np.ndarray, size: np.ndarray, nats: np.ndarray, languages: int, kept: float) -> np.ndarray:
    """By language and length the nats that the share ``kept`` of these texts does not exceed.

    With few texts of a language and length, its median and the distance that
    texts of all languages keep from theirs decide; without any, all is accepted.
    """
    out = np.full((languages, len(LENGTHS)), np.inf)
    for k in range(len(LENGTHS)):
        own = {i: nats[(size == k) & (place == i)] for i in np.unique(place[size == k])}
        if own:
            usual = np.quantile(np.concatenate([x - np.median(x) for x in own.values()]), kept, method="higher")
            for i, x in own.items():
                out[i, k] = np.quantile(x, kept, method="higher") if len(x) >= ENOUGH else np.median(x) + usual
    return out


def learn(samples: DataFrame, kept: float = 0.999) -> Model:
    """A model of the languages in ``samples``, a bounded number of rows with ``text`` and ``lang``.

    N-grams are counted where the texts are; the driver gets one row for each
    n-gram and language, of which there are at most 2^24 a language and in
    practice some ten thousands.  One text in five is not counted but measured,
    as a whole and cut to each of LENGTHS: later texts are rejected if they need
    more nats for each symbol than the share ``kept`` of these.  Without any text to
    learn from, the model knows no language and accepts no text.
    """
    small_batches(samples.sparkSession)
    samples = samples.filter("text is not null and lang is not null").select("lang", "text")
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for part in text_slices([batch.filter(pc.equal(batch["lang"], lang))]):
                    grams, times = np.unique(_grams(symbols_of(part["text"])[0], ORDER), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int32)), pa.array(times)],
                        ["lang", "gram", "n"],
                    )

    # Held texts are counted apart, for languages that have no others.
    split = samples.select(F.concat(F.when(held, "-").otherwise("+"), "lang").alias("lang"), "text")
    counted = split.mapInArrow(count, "lang string, gram int, n bigint")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    marked = pc.unique(rows["lang"]).to_pylist()
    used = [x for x in marked if x[0] == "+" or "+" + x[1:] not in marked]
    rows = rows.filter(pc.is_in(rows["lang"], pa.array(used, pa.string())))
    rows = rows.set_column(0, "lang", pc.utf8_slice_codeunits(rows["lang"], 1))
    if not rows.num_rows:
        return Model([], [], [], np.empty((0, len(LENGTHS))))
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    places = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    model = fit(languages, places, rows["gram"].to_numpy().astype(np.uint32), rows["n"].to_numpy())

    def measure(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            found, starts = symbols_of(batch["text"])
            lengths = np.diff(starts)
            whole = np.searchsorted(LENGTHS, lengths, side="right") - 1
            parts = [(whole[whole >= 0], model.cross_entropy(found, starts)[whole >= 0])]
            for size, length in enumerate(LENGTHS):
                begin = starts[:-1][lengths > length]
                cut = found[(begin[:, None] + np.arange(length)).ravel()]
                if len(begin):
                    parts.append((np.full(len(begin), size), model.cross_entropy(cut, np.arange(len(begin) + 1) * length)))
            sizes, nats = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nats.argmin(axis=1)), pa.array(sizes), pa.array(nats.min(axis=1))], ["place", "size", "nats"]
            )

    # A few numbers for each text held back.
    texts = samples.filter(held).mapInArrow(measure, "place bigint, size bigint, nats double").toArrow()
    place, size, nats = (texts[c].to_numpy() for c in ("place", "size", "nats"))
    model.limits = limits(place, size, nats, len(languages), kept)
    return model


def sample_languages(docs: DataFrame, most: int = 5_000) -> DataFrame:
    """``(doc_id, text, lang)``: about ``most`` rows of each language, all of one with fewer, chosen by a hash."""
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"))
    # The text tells rows without a doc_id apart.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52))
    chosen = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).filter(place < F.lit(float(most << 52)) / F.col("_n"))
    return chosen.select("doc_id", "text", "lang")


def in_known_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the model's languages."""

    def choose(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.judge(batch["text"])[2]))

    return docs.mapInArrow(choose, docs.schema)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` and, in place of any by that name, ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    ``lang_pred`` is ``und``, with score 0 and not accepted, if the text is
    missing or has no letter.  All other texts get the likeliest language,
    however short; ``lang_accepted`` is false if the text needs more nats for
    each symbol than nearly all texts of that language and length do.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    names = pa.array([*model.languages, UNDETERMINED])

    def label(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            place, score, fits = model.judge(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(place % len(names))), pa.array(score), pa.array(fits)],
                [*batch.schema.names, "lang_pred", "lang_score", "lang_accepted"],
            )

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(label, f"{fields}, lang_pred string, lang_score double, lang_accepted boolean")
