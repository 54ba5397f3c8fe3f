"""Benchmark passages in documents, found by a random-walk embedding and confirmed by edit distance.

Words are the symbols.  The CGK embedding reads a window of n words in 2n
steps: each step writes the word it stands on, and a random bit of that word
decides whether it moves on.  Windows that differ in few edits fall into step
again, so edit distance becomes Hamming distance, and windows that agree on a
sample of steps are candidates.  The edit distance between the item and the
best part of the document decides.

Items are grouped by size.  Windows are short, so that some of them have few
edits however long the item is.  They start at every word of an item, but only
at every so many words of a document.  That distance and the number of walks
are chosen for each group by trials on random words, so that items with as many
edits as allowed are found with the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from shelfstar.llm.common import text_slices
from shelfstar.llm.words import ALPHANUMERIC, joined, mixed, span_hashes, word_spans

#: Items with fewer words than this occur by chance in clean documents and are never reported.
MIN_WORDS = 5
RECALL = 0.99  # wanted of items with as many edits as allowed
WIDTH = 10  # words in a window, fewer for short items
TRIALS = 500  # random items on which a group's recall is measured
WALKS = (2, 4, 8, 16)  # numbers of embeddings to choose from, each with its own random bits
SAMPLES = 8  # keys taken from each embedding
STEPS_IN_KEY = 4
SEED = 11
AT_ONCE = 1 << 18  # windows embedded together
MOST = 1 << 20  # candidates listed before equal ones are merged
LONG = 10_000  # words of a text in which repeated stretches are looked for


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, in lower case and without punctuation, and where each text's words start (and end)."""
    lowered = pc.fill_null(pc.utf8_lower(texts), "").cast(pa.binary()).to_pylist()
    data, starts = joined(lowered)
    first, last = word_spans(data, ALPHANUMERIC)
    return span_hashes(data, first, last), np.searchsorted(first, starts)


def _random(*parts: int) -> np.random.Generator:
    return np.random.default_rng([SEED, *parts])


def keys(words: np.ndarray, at: np.ndarray, width: int, walks: int) -> Iterator[np.ndarray]:
    """For each walk and sample one key for each window: ``width`` words from each position in ``at`` on."""
    steps = 2 * width
    for walk in range(walks):
        draw = _random(width, walk)
        salt = np.uint64(int(draw.integers(1 << 63)) * 2 + 1)
        samples = [draw.choice(steps, STEPS_IN_KEY, replace=False) for _ in range(SAMPLES)]
        bits = words * salt
        wanted, seen = {int(s) for s in np.concatenate(samples)}, {}
        place = np.zeros(len(at), np.int64)
        for step in range(max(wanted) + 1):
            now = at + np.minimum(place, width - 1)
            if step in wanted:
                # Past the end stands a blank.
                seen[step] = np.where(place < width, words[now], np.uint64(0))
            place += (bits[now] >> np.uint64(63 - step % 48) & np.uint64(1)).astype(np.int64)
        for number, sample in enumerate(samples):
            key = np.full(len(at), walk * SAMPLES + number + (width << 10), np.uint64)
            for step in sample:
                key = key * np.uint64(0x9E3779B97F4A7C15) + seen[int(step)]
            yield key


@lru_cache(maxsize=256)
def window_plan(size: int, share: float) -> tuple[int, int, int]:
    """For items of ``size`` words: the width of windows, their distance in documents, and the number of walks.

    Of the choices that find RECALL of random items with ``share`` of their
    words edited, the one with the fewest walks and then the fewest windows.
    Distances grow with the items, so trials need no long ones.  If no choice
    finds as many, it is the most thorough one.
    """

    def left(words: int) -> int:
        """What remains of an item that has lost as many words as allowed."""
        return max(1, words - int(share * words + 1e-9))

    # Windows of fewer than four words would be met everywhere.
    width = max(min(4, left(size)), min(WIDTH, left(size) * 2 // 3))
    tried = min(size, 8 * WIDTH)
    draw = _random(size)
    items = draw.integers(1 << 63, size=(TRIALS, tried), dtype=np.uint64)
    # Of the edited words a third each is dropped, changed, and given a new one in front.
    edits = int(share * tried + 1e-9)
    places = np.argsort(draw.random(items.shape), axis=1)[:, :edits]
    times = np.ones(items.shape, np.int64)
    np.put_along_axis(times, places, draw.integers(3, size=places.shape), axis=1)
    changed = np.zeros(items.shape, bool)
    np.put_along_axis(changed, places, True, axis=1)
    upto = np.cumsum(times)
    texts = np.repeat(items.ravel(), times.ravel())
    new = upto[(changed & (times > 0)).ravel()] - times[changed & (times > 0)]
    texts[new] = draw.integers(1 << 63, size=len(new), dtype=np.uint64)
    lengths = times.sum(axis=1)
    text = np.repeat(np.arange(TRIALS), lengths)
    inside = np.arange(len(texts)) - (np.cumsum(lengths) - lengths)[text]
    at = np.flatnonzero(inside + width <= lengths[text])
    item, offset = np.divmod(np.arange(TRIALS * (tried - width + 1)), tried - width + 1)
    shift = draw.random(TRIALS)
    for walks in WALKS:
        met = np.zeros(len(at), bool)
        for known, found in zip(keys(items.ravel(), item * tried + offset, width, walks), keys(texts, at, width, walks)):
            met |= np.isin(found + text[at].astype(np.uint64), known + item.astype(np.uint64))
        for windows in range(1, left(tried) - width + 2):
            apart = (left(tried) - width + 1) // windows
            seen = met & (inside[at] % apart == (shift * apart).astype(np.int64)[text[at]])
            if len(np.unique(text[at[seen]])) >= RECALL * TRIALS:
                return width, (left(size) - width + 1) // windows, walks
    return width, 1, WALKS[-1]


@dataclass
class Items:
    """Some benchmark items and the keys of their windows."""

    ids: list
    words: np.ndarray
    starts: np.ndarray
    share: float  # of an item's words that may be edited
    plans: dict[int, tuple[int, int, int]] = field(default_factory=dict)  # by a group's smallest size

    def __post_init__(self):
        sizes = np.diff(self.starts)
        # Which words each item has, as a filter: a bit may be set by chance, never missing.
        self.has = np.zeros(1 << 22, bool)
        self.has[self._place(self.words, np.repeat(np.arange(len(sizes)), sizes))] = True
        self.groups = []  # width of windows, distance in documents, walks, and by key: filter, keys, item, offset
        low = MIN_WORDS
        while low <= sizes.max(initial=0):
            high = max(low + 1, low * 3 // 2)
            own = np.flatnonzero((sizes >= low) & (sizes < high))
            if len(own):
                width, apart, walks = self.plans.get(low) or window_plan(low, self.share)
                self.plans[low] = width, apart, walks
                item = np.repeat(own, sizes[own] - width + 1)
                offset = np.concatenate([np.arange(sizes[i] - width + 1) for i in own])
                indexes = []
                for found in keys(self.words, self.starts[item] + offset, width, walks):
                    order = np.argsort(found)
                    bits = np.zeros(_filter_size(len(found)), bool)
                    bits[_in_filter(found, bits)] = True
                    indexes.append((bits, found[order], item[order].astype(np.int32), offset[order].astype(np.int32)))
                self.groups.append((width, apart, walks, indexes))
            low = high

    def _place(self, words: np.ndarray, items: np.ndarray) -> np.ndarray:
        return (words ^ items.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) >> np.uint64(42)

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Text, item, and the word at which the item would start, where a window shares a key.

        They come for one run of windows at a time, each once, in ascending order; equal
        ones are merged while they arrive.  Where a long text repeats itself, only the first
        of windows with the same surroundings is searched: the others find the same, later.
        """
        text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        # An item may start before its text does; with this much room between texts a place still tells the text.
        room, count = int(np.diff(self.starts).max(initial=1)), len(self.starts) - 1
        first_place = starts[:-1] + room * np.arange(len(starts) - 1)
        for width, apart, walks, indexes in self.groups:
            inside = np.arange(len(words)) - starts[text_of]
            last = starts[text_of + 1] - width - starts[text_of]
            windows = np.flatnonzero((inside % apart == 0) & (inside <= last))
            longest = int(np.diff(self.starts)[indexes[0][2]].max())
            windows = windows[_first_met(words, starts, windows, longest + int(self.share * longest) + 1)]
            for begin in range(0, len(windows), AT_ONCE):
                at = windows[begin : begin + AT_ONCE]
                merged, size, limit = [np.empty(0, np.int64)], 0, MOST
                for (bits, known, item, offset), found in zip(indexes, keys(words, at, width, walks)):
                    maybe = np.flatnonzero(bits[_in_filter(found, bits)])
                    first = np.searchsorted(known, found[maybe])
                    times = np.searchsorted(known, found[maybe], side="right") - first
                    upto = np.cumsum(times)
                    for part in np.split(np.arange(len(times)), np.searchsorted(upto, np.arange(MOST, upto[-1:].sum(), MOST))):
                        near = np.repeat(first[part], times[part]) + _counting(times[part])
                        place = np.repeat(at[maybe[part]], times[part])
                        merged.append((place - offset[near] + room * (text_of[place] + 1)) * count + item[near])
                        size += len(near)
                        if size > limit:
                            merged = [np.unique(np.concatenate(merged))]
                            size, limit = len(merged[0]), MOST + 2 * len(merged[0])
                place, item = np.divmod(np.unique(np.concatenate(merged)), count)
                if len(place):
                    text = np.searchsorted(first_place, place, side="right") - 1
                    yield text, item, place - room * (text + 1)

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, edits and first word of every item found in a text, its best place only."""
        words, starts = words_of(texts)
        best = np.empty((4, 0), np.int64)
        for text, item, place in self.candidates(words, starts):
            edits = self._edits(words, starts, text, item, place)
            good = edits <= self._most(item)
            found = np.stack([text, item, edits, np.maximum(place - starts[text], 0)])[:, good]
            best = np.concatenate([best, found], axis=1)
            best = best[:, np.lexsort([best[3], best[2], best[1], best[0]])]
            new = np.ones(best.shape[1], bool)
            new[1:] = (best[0, 1:] != best[0, :-1]) | (best[1, 1:] != best[1, :-1])
            best = best[:, new]
        return tuple(best)

    def _most(self, item: np.ndarray) -> np.ndarray:
        """How many edits each of these items may have."""
        return (self.share * np.diff(self.starts)[item] + 1e-9).astype(np.int64)

    def _edits(
        self, words: np.ndarray, starts: np.ndarray, text: np.ndarray, item: np.ndarray, place: np.ndarray
    ) -> np.ndarray:
        """The edits between each candidate's item and the best part of its text near the place; the item's size if too many."""
        sizes = np.diff(self.starts)[item]
        edits = sizes.copy()
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            room = int(self._most(item[same[:1]])[0])
            for part in np.array_split(same, -(-len(same) * int(size) // (1 << 19))):
                at = place[part, None] + np.arange(-room, size + room)
                within = (at >= starts[text[part], None]) & (at < starts[text[part] + 1, None])
                region = np.where(within, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
                # Words that stay as they are must stand in the region.
                enough = self.has[self._place(region, item[part, None])].sum(axis=1) >= size - room
                part, region = part[enough], region[enough]
                if len(part):
                    edits[part] = edit_distances(self.words[self.starts[item[part], None] + np.arange(size)], region)
        return edits


def _first_met(words: np.ndarray, starts: np.ndarray, windows: np.ndarray, reach: int) -> np.ndarray:
    """Which windows are the first of their text with the same ``reach`` words before and after their start.

    Only LONG texts are looked at; in others every window counts as new.
    """
    new = np.ones(len(windows), bool)
    for text in np.flatnonzero(np.diff(starts) > LONG):
        around, step = words[starts[text] : starts[text + 1]], 1
        # Each round a position's hash covers twice as many words from there on.
        while step < 2 * reach:
            after = np.zeros_like(around)
            after[:-step] = around[step:]
            around, step = mixed(around + mixed(after + np.uint64(step))), 2 * step
        own = np.arange(*np.searchsorted(windows, starts[text : text + 2]))
        own = own[windows[own] - starts[text] >= reach]
        first = np.unique(around[windows[own] - starts[text] - reach], return_index=True)[1]
        new[own] = False
        new[own[first]] = True
    return new


def _filter_size(count: int) -> int:
    """A power of two with 16 to 32 places for each key, so that a task's many filters grow with the items only."""
    return 1 << min(20, max(1, count).bit_length() + 4)


def _in_filter(found: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Where each key stands in the filter ``bits``: its first binary digits."""
    return found >> np.uint64(65 - len(bits).bit_length())


def _counting(times: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each number of ``times``, one after the other."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def edit_distances(targets: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """For each row the fewest edits that turn its target into some run of words of its region."""
    along = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(targets), len(along)), np.int64)
    for number, word in enumerate(targets.T, 1):
        change = np.empty_like(row)
        change[:, 0] = number
        change[:, 1:] = np.minimum(row[:, :-1] + (regions != word[:, None]), row[:, 1:] + 1)
        row = np.minimum.accumulate(change - along, axis=1) + along
    return row.min(axis=1)


def blocks(benchmark: DataFrame, share: float, most_words: int) -> Iterator[Items]:
    """The items of ``benchmark`` in blocks of about ``most_words`` words, one on the driver at a time."""
    ids, parts, size = [], [], 0
    for row in benchmark.filter("text is not null").orderBy("item_id", "text").toLocalIterator():
        words, _ = words_of(pa.array([row["text"]]))
        ids.append(row["item_id"])
        parts.append(words)
        size += len(words)
        if size >= most_words:
            yield Items(ids, np.concatenate(parts), np.cumsum([0, *map(len, parts)]), share)
            ids, parts, size = [], [], 0
    if ids:
        yield Items(ids, np.concatenate(parts), np.cumsum([0, *map(len, parts)]), share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_words: int = 100_000) -> DataFrame:
    """``(doc_id, item_id, edits, first_word)`` for each document and each benchmark item it contains.

    An item is contained if some run of the document's words can be turned
    into it with at most ``1 - similarity`` edits for each of its words.  Case
    and punctuation do not count.  Items of fewer than five words and missing
    texts match nothing; a null doc_id is returned as such.

    Documents are read once for each block of the benchmark and not shuffled;
    a block's words, of a size bound by ``block_words``, are sent to all tasks.
    """
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, first_word bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in blocks(benchmark, 1 - similarity, block_words):
        sent = _send(docs.sparkSession, items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent):
            own = Items(*sent.value)
            names = pa.array(own.ids)
            for batch in text_slices(batches):
                text, item, edits, place = own.matches(batch["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(text)),
                        names.take(pa.array(item)),
                        pa.array(edits.astype(np.int32)),
                        pa.array(place),
                    ],
                    ["doc_id", "item_id", "edits", "first_word"],
                )

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def _send(spark: SparkSession, items: Items) -> Broadcast:
    return spark.sparkContext.broadcast((items.ids, items.words, items.starts, items.share, items.plans))


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_words: int = 100_000
) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, by the same measure as ``find_leaks``."""
    for items in blocks(benchmark, 1 - similarity, block_words):
        sent = _send(docs.sparkSession, items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent):
            own = Items(*sent.value)
            for batch in text_slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[own.matches(batch["text"])[0]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
