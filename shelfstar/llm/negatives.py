"""Hard negatives for contrastive training: rows near an anchor that have another label.

An anchor's positives are its nearest rows of the same label.  For each of them
the negatives are the best rows of other labels whose score lies in a window
just below the positive's.  Both searches are threshold joins in the manner of
L2AP, run over tiles of rows:

* a row is indexed only as far as the norm of the rest of its vector could still
  lift a score to the threshold; rows are sorted by that length, so the postings
  of each block of dimensions are the first rows of the tile;
* partial scores add up block by block, and a row goes once the norms of what is
  left cannot lift it to any anchor's threshold;
* thresholds start high and fall until each window has enough rows.  What a task
  has found so far bounds its next tiles from below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.session import materialize

SCALE = 256
BLOCK = 8  # dimensions whose postings are added up together
TILE = 1024  # rows searched together
ANCHORS = 2048  # anchors that go to all tasks together, roughly
#: Thresholds as shares of the highest possible score, from the first try on; the last try is the window's own floor.
TRIES = (0.8, 0.6, 0.4, 0.2)


def integers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, each component times SCALE and rounded down; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * values)
    return out


def _rest(vectors: np.ndarray) -> np.ndarray:
    """By row and block of dimensions: the norm of the vector from that block on, and 0 at the end."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], BLOCK), axis=1)
    return np.sqrt(np.concatenate([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1))], axis=1))


@dataclass
class Tile:
    """Rows to search: ``ids``, ``labels`` and integer ``vectors``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.rest = _rest(self.vectors)

    def at_least(self, anchors: Tile, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of an anchor and a row whose score reaches the anchor's threshold: places and scores."""
        norm = np.maximum(anchors.rest[:, 0], 1e-300)
        # A row whose rest from a block on has a smaller norm than this cannot reach any threshold by the rest alone.
        reach = (least / norm).min()
        indexed = (self.rest[:, :-1] >= reach * (1 - 1e-9)).sum(axis=1) if reach > 0 else np.full(len(self.ids), self.rest.shape[1] - 1)
        rows = np.argsort(-indexed, kind="stable")
        depth, vectors = indexed[rows], self.vectors[rows]
        partial, alive = np.zeros((len(least), len(rows))), depth > 0
        for block in range(int(depth.max(initial=0))):
            posted = np.flatnonzero(alive & (depth > block))
            dims = slice(block * BLOCK, (block + 1) * BLOCK)
            partial[:, posted] += anchors.vectors[:, dims] @ vectors[posted, dims].T
            left = anchors.rest[:, block + 1, None] * self.rest[rows[posted], block + 1]
            alive[posted] = (partial[:, posted] + left * (1 + 1e-9) + 1e-6 >= least[:, None]).any(axis=0)
        live = np.flatnonzero(alive)
        left = anchors.rest[:, depth[live]] * self.rest[rows[live], depth[live]]
        anchor, row = np.nonzero(partial[:, live] + left * (1 + 1e-9) + 1e-6 >= least[:, None])
        row = live[row]
        score = partial[anchor, row]
        open_ = np.flatnonzero(depth[row] * BLOCK < self.vectors.shape[1])
        for part in np.array_split(open_, -(-len(open_) // 65_536) or 1):
            # What was not indexed is added for the pairs that remain.
            late = np.arange(self.vectors.shape[1]) >= BLOCK * depth[row[part], None]
            score[part] += np.einsum("ij,ij->i", anchors.vectors[anchor[part]], vectors[row[part]] * late)
        good = score >= least[anchor]
        return anchor[good], rows[row[good]], score[good]


def _lowest(bounds: np.ndarray) -> np.ndarray:
    """The lowest bound of each anchor's windows; infinite if it has none."""
    return np.where(np.isnan(bounds), np.inf, bounds).min(axis=1)


class Search:
    """The ``most`` best allowed rows of each window of each anchor, over any number of tiles.

    ``low`` and ``high`` hold an anchor's windows, both ends included; NaN where it has fewer.
    """

    def __init__(self, anchors: Tile, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.anchors, self.low, self.high, self.same, self.most = anchors, low, high, same_label, most
        self.floor = low.copy()  # a window takes no lower score any more
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))  # anchor, id, score

    def add(self, tile: Tile) -> None:
        most = self.anchors.rest[:, 0] * tile.rest[:, 0].max(initial=0)
        most = np.minimum(most, np.where(np.isnan(self.high), -np.inf, self.high).max(axis=1))
        floor, lowest = _lowest(self.floor), _lowest(self.low)
        todo = np.flatnonzero(floor <= most)
        for share in (*TRIES, -np.inf):
            if not len(todo):
                return
            # Full windows leave nothing to guess: only scores above their floor count.
            guess = np.where(floor > lowest, -np.inf, share * np.maximum(most, 0) if share > 0 else -np.inf)
            least = np.maximum(floor, guess)[todo]
            own = Tile(self.anchors.ids[todo], self.anchors.labels[todo], self.anchors.vectors[todo])
            anchor, row, score = tile.at_least(own, least)
            anchor = todo[anchor]
            allowed = (self.anchors.labels[anchor] == tile.labels[row]) == self.same
            allowed &= self.anchors.ids[anchor] != tile.ids[row]
            self._keep(anchor[allowed], tile.ids[row[allowed]], score[allowed])
            # An anchor is done once its windows are full down to the threshold, or that was their floor.
            floor = _lowest(self.floor)
            todo = todo[least > floor[todo]]

    def _keep(self, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Takes new pairs in and drops those that are not among the best of any window."""
        anchor, ids, score = (np.concatenate(x) for x in zip(self.found, (anchor, ids, score)))
        order = np.lexsort((ids, -score, anchor))
        # A lower threshold finds the same pairs again.
        order = order[(np.diff(ids[order], prepend=-1) != 0) | (np.diff(anchor[order], prepend=-1) != 0)]
        anchor, ids, score = anchor[order], ids[order], score[order]
        kept = np.zeros(len(order), bool)
        for k in range(self.low.shape[1]):
            inside = np.flatnonzero((score >= self.low[anchor, k]) & (score <= self.high[anchor, k]))
            own = anchor[inside]
            rank = np.arange(len(own)) - np.searchsorted(own, own)
            kept[inside[rank < self.most]] = True
            full = inside[rank == self.most - 1]
            self.floor[anchor[full], k] = score[full]
        self.found = anchor[kept], ids[kept], score[kept]


def _search(rows: DataFrame, anchors: Tile, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """``(anchor_id, id, score)``: what each task found among its rows, a few for each window."""
    width = anchors.vectors.shape[1]

    def find(batches: Iterator[pa.RecordBatch]):
        search = Search(anchors, low, high, same_label, most)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                search.add(_tile(batch.slice(start, TILE), width))
        anchor, ids, score = search.found
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[anchor]), pa.array(ids), pa.array(score.astype(np.int64))], ["anchor_id", "id", "score"]
        )

    return rows.mapInArrow(find, "anchor_id bigint, id bigint, score bigint")


def _tile(rows: pa.RecordBatch, width: int) -> Tile:
    return Tile(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), integers(rows["embedding"], width))


def _best(found: DataFrame, by: list[str], most: int) -> DataFrame:
    """The best rows of each group with their ``rank`` from 1; ties go to the smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def usable(rows: DataFrame) -> DataFrame:
    """``(vec_id, label, embedding)`` of all rows that can take part, one for each vec_id.

    A row without a vec_id, label or vector takes no part, nor one with a component that is
    missing or not finite.  Of rows that share a vec_id the one with the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    return good.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(whole).alias("_row")).select("vec_id", "_row.*")


def mine(rows: DataFrame, anchor: Column, positives: int = 5, most: int = 5, least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchor``, a condition on ``vec_id``, says which
    rows are anchors.  Scores are inner products of the components times 256, rounded down; they are
    exact below 2^53.  An anchor's positives are the ``positives`` best other rows of its label.  Each
    gets the ``most`` best rows of other labels that score at least ``least_percent`` of
    what the positive does and no more than it.  Ties go to the smaller vec_id.

    All anchors are searched for in all rows, ANCHORS at a time, which is the most that
    is ever sent to the tasks.  See :func:`usable` for the rows that take part.
    """
    stored = materialize(usable(rows))
    chosen = stored.filter(anchor)
    sizes = stored.agg(F.max(F.size("embedding")).alias("width"), F.count(F.when(anchor, 1)).alias("anchors")).first()
    width = BLOCK * max(1, -(-(sizes["width"] or 0) // BLOCK))
    parts = -(-sizes["anchors"] // ANCHORS)
    cuts = chosen.stat.approxQuantile("vec_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds, out = [None, *cuts, None], []
    for low, high in zip(bounds, bounds[1:]):
        part = chosen.filter(F.lit(True) if low is None else F.col("vec_id") > low)
        part = part.filter(F.lit(True) if high is None else F.col("vec_id") <= high)
        table = part.toArrow()
        anchors = pa.concat_batches(table.to_batches() or [pa.RecordBatch.from_pylist([], table.schema)])
        out.append(_mine_part(stored, _tile(anchors, width), positives, most, least_percent))
    return reduce(DataFrame.unionAll, out)


def _mine_part(rows: DataFrame, anchors: Tile, positives: int, most: int, least_percent: int) -> DataFrame:
    size = len(anchors.ids)
    open_ended = np.full((size, 1), np.inf)
    near = _best(_search(rows, anchors, -open_ended, open_ended, True, positives), ["anchor_id"], positives)
    near = materialize(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"))
    # A few scores for each of these anchors.
    known = near.select("anchor_id", "rank", "positive_score").toArrow()
    order = np.argsort(anchors.ids)
    place = order[np.searchsorted(anchors.ids, known["anchor_id"].to_numpy(), sorter=order)]
    high = np.full((size, positives), np.nan)
    high[place, known["rank"].to_numpy() - 1] = known["positive_score"].to_numpy()
    found = _search(rows, anchors, np.ceil(high * least_percent / 100), high, False, most).join(near.drop("rank"), "anchor_id")
    inside = (100 * F.col("score") >= least_percent * F.col("positive_score")) & (F.col("score") <= F.col("positive_score"))
    return _best(found.filter(inside), ["anchor_id", "positive_id"], most).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
