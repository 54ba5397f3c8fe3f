"""Token ids of a corpus in Parquet files that serve both selective and whole reads.

A file holds documents in ascending order of their ids, one row each:

* ``doc_id``, ``n_tokens`` and ``before`` (ids of the same part that stand before
  the document) in delta encoding, so that an index read costs a few bytes a row;
* ``part``, the number of the file's range of documents;
* ``tokens``, a list of ids in dictionary encoding, 16 bits an id at most for
  the usual vocabularies.

Row groups and pages are kept small and carry column and page indexes, so that
a reader that asks for some documents decodes only their pages.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.common import ROWS_AT_ONCE, give_back, small_batches, text_slices
from shelfstar.llm.words import span_hashes

#: A space beside other white space belongs to it in the byte-level split, so a text is not cut there.
_SPACES = r"\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNSAFE_SPACE = f"[{_SPACES}] | [{_SPACES}]"
#: Words whose ids a Python worker keeps (about 40 bytes each); others are encoded anew in each slice of texts.
KNOWN_WORDS = 1_200_000
AT_ONCE = 1 << 13  # texts or words given to the tokenizer together

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#before": "false",
}


class Encoder:
    """Encodes whole texts by a byte-level tokenizer, each different word once.

    The tokenizer never joins text across a single space that stands between
    two other characters, so a text can be cut before such spaces and the ids
    of its pieces put together.  Texts with other white space around a space
    are encoded in one piece, and so are those that hold the string of an added
    token such as ``<|endoftext|>``.  That string gets the token's own id, as the
    tokenizers library does it, or is ordinary text with ``special_as_text``.
    Known words are told apart by 64-bit hashes.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False, most_known: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        self.most_known = most_known
        added = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.uncut = "|".join([UNSAFE_SPACE, *map(re.escape, added)])
        self.hashes = np.empty(0, np.uint64)  # of known words, sorted
        self.spans = np.empty((0, 2), np.int32)  # where the ids of each start and end in self.ids
        self.ids, self.used = np.empty(1 << 20, np.int32), 0

    def _add(self, texts: pa.Array, at: int, lead: str = "") -> tuple[np.ndarray, int]:
        """Writes the ids of ``texts``, each after ``lead``, to self.ids from ``at`` on; their spans, and the end of all."""
        ends = [np.array([at])]
        # The tokenizer's own results take far more memory than ids, so few are held at a time.
        for start in range(0, len(texts), AT_ONCE):
            part = [lead + t for t in texts[start : start + AT_ONCE].to_pylist()]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ends.append(at + np.cumsum([len(ids) for ids in found]))
            stop = int(ends[-1][-1])
            if stop > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(max(stop - len(self.ids), len(self.ids) // 2), np.int32)])
            self.ids[at:stop] = np.fromiter(chain.from_iterable(found), np.int32, stop - at)
            at = stop
        ends = np.concatenate(ends)
        return np.stack([ends[:-1], ends[1:]], axis=1).astype(np.int32), at

    def _words(self, words: pa.Array) -> tuple[np.ndarray, int]:
        """Spans in self.ids of each of these different words with a space before it; where the next ids may go."""
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        spans = np.empty((len(words), 2), np.int32)
        spans[known] = self.spans[place[known]]
        new = np.flatnonzero(~known)
        spans[new], stop = self._add(words.take(pa.array(new)), self.used, " ")
        kept = new[: max(0, self.most_known - len(self.hashes))]
        if len(kept):
            order = kept[np.argsort(hashes[kept])]
            self.hashes = np.insert(self.hashes, place[order], hashes[order])
            self.spans = np.insert(self.spans, place[order], spans[order], axis=0)
            self.used = int(spans[kept[-1], 1])
        return spans, stop

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (none missing), and how many each text has."""
        whole = pc.match_substring_regex(texts, self.uncut)
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = pieces.offsets.to_numpy()
        words = pieces.flatten()
        # A text's first piece has no space before it; it and the uncut texts are encoded as they are.
        heads = pc.if_else(whole, texts, words.take(pieces.offsets[:-1]))
        coded = words.dictionary_encode()
        spans, free = self._words(coded.dictionary)
        spans = spans[coded.indices.to_numpy()]
        spans[starts[:-1]], _ = self._add(heads, free)
        sizes = spans[:, 1] - spans[:, 0]
        upto = np.zeros(len(sizes) + 1, np.int32)
        np.cumsum(sizes, out=upto[1:])
        source = np.repeat(spans[:, 0] - upto[:-1], sizes)
        source += np.arange(len(source), dtype=np.int32)
        return self.ids[source], np.diff(upto[starts])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, special_as_text: bool, most_known: int) -> Encoder:
    return Encoder(tokenizer_file, special_as_text, most_known)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, special_as_text: bool = False, low_memory: bool = False
) -> DataFrame:
    """``(part, before, doc_id, n_tokens, tokens)`` in ascending order of ``doc_id``, nulls first.

    ``tokens`` are the ids of the whole text and then ``end_id``; a missing
    text has only that.  Documents that share a doc_id stand in the order of
    their texts' hashes, so that no text has to be sampled for the ranges.

    With ``low_memory`` a task works on fewer texts at once and keeps fewer words, which leaves room for a job's other steps in the same Python workers but takes longer.
    """

    def encoded(batches):
        part, before = TaskContext.get().partitionId(), 0
        encoder = _encoder(tokenizer_file, special_as_text, 500_000 if low_memory else KNOWN_WORDS)
        for batch in text_slices(batches, 1 << 21 if low_memory else 1 << 22):
            ids, counts = encoder.encode(batch["text"])
            ends = np.cumsum(counts, dtype=np.int64)
            ids = np.insert(ids, ends, end_id)
            ends = np.r_[0, ends + np.arange(1, len(ends) + 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(before + ends[:-1]),
                    batch["doc_id"],
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                ],
                ["part", "before", "doc_id", "n_tokens", "tokens"],
            )
            before += int(ends[-1])

    small_batches(docs.sparkSession, 1000 if low_memory else ROWS_AT_ONCE)
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .mapInArrow(encoded, f"part int, before bigint, doc_id {kind}, n_tokens bigint, tokens array<int>")
    )


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, special_as_text: bool = False, low_memory: bool = False
) -> None:
    """Encodes ``docs`` as :func:`encode_documents` does and writes the files to the new folder ``path``."""
    rows = encode_documents(docs, tokenizer_file, end_id, special_as_text, low_memory)
    rows.write.options(**FILE_OPTIONS).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens)`` of each document, without reading token ids.

    ``start`` is the number of ids of all documents before it.  Only one number
    for each part, its count of ids, passes through the driver.
    """
    return _with_starts(spark.read.parquet(path).select("part", "before", "doc_id", "n_tokens"), path)


def _with_starts(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``start`` for their ``part`` and ``before``."""
    spark = rows.sparkSession
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    upto = accumulate((r["n"] for r in parts), initial=0)
    starts = spark.createDataFrame([(r["part"], n) for r, n in zip(parts, upto)], "part int, _start bigint")
    others = [c for c in rows.columns if c not in ("part", "before", "doc_id")]
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("_start") + F.col("before")).alias("start"), *others
    )


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, tokens)`` of all documents, or of those in ``doc_ids``, by their pages only."""
    rows = spark.read.parquet(path).select("doc_id", "tokens")
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` from the files.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches):
        _encoder.cache_clear()  # a worker that encoded texts before has no more use for what it knows
        for batch in batches:
            lists = batch["tokens"]
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = lists.offsets.to_numpy().astype(np.int64) * 4
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("part", "before", "doc_id")), pa.array(np.diff(ends) // 4), pa.array(sums, pa.int64())],
                ["part", "before", "doc_id", "n_tokens", "ids_crc32"],
            )
            del batch, lists, ids
        give_back()

    small_batches(spark)
    rows = spark.read.parquet(path)
    kind = dict(rows.dtypes)["doc_id"]
    read = rows.select("part", "before", "doc_id", "tokens").mapInArrow(
        digest, f"part int, before bigint, doc_id {kind}, n_tokens bigint, ids_crc32 bigint"
    )
    return _with_starts(read, path)
