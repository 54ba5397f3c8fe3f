"""Token files against whole texts encoded one by one."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfstar.llm import jobs, tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def check(spark, docs, path, tokenizer):
    texts = docs.selectExpr("doc_id", "text", "xxhash64(coalesce(text, ''))").collect()
    texts = [r[:2] for r in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]
    start, expected = 0, []
    for n, text in texts:
        ids = plain_ids(tokenizer, text)
        expected.append((n, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokens.token_digests(spark, path).collect()), key=lambda r: r[1]) == expected
    assert sorted(map(tuple, tokens.read_index(spark, path).collect()), key=lambda r: r[1]) == [r[:3] for r in expected]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_hold_the_ids_of_whole_texts_in_order(spark, data_dir, folder, tokenizer, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    tokens.write_tokens(docs, str(tmp_path / "t"), jobs.tokenizer_file(), 2)
    check(spark, docs, str(tmp_path / "t"), tokenizer)


def test_odd_texts_and_selected_documents(spark, odd_docs, no_docs, tokenizer, tmp_path):
    tokens.write_tokens(odd_docs, str(tmp_path / "t"), jobs.tokenizer_file(), 2)
    check(spark, odd_docs, str(tmp_path / "t"), tokenizer)
    some = {r["doc_id"]: r["tokens"] for r in tokens.read_tokens(spark, str(tmp_path / "t"), [7, 9]).collect()}
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert some == {n: plain_ids(tokenizer, texts[n]) for n in (7, 9)}
    tokens.write_tokens(no_docs, str(tmp_path / "none"), jobs.tokenizer_file(), 2)
    assert tokens.token_digests(spark, str(tmp_path / "none")).count() == 0


def test_strings_of_added_tokens_are_text_only_on_request(tokenizer):
    texts = pa.array(["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|> y"])
    ids, counts = tokens.Encoder(jobs.tokenizer_file()).encode(texts)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [plain_ids(tokenizer, t)[:-1] for t in texts.to_pylist()]
    assert counts[0] == 4
    assert tokens.Encoder(jobs.tokenizer_file(), special_as_text=True).encode(texts)[1][0] > 4


def test_white_space_of_all_kinds_is_encoded_as_in_one_piece(tokenizer):
    draw = np.random.default_rng(2)
    signs = [" ", " ", " ", "\n", "\t", "\r\n", " ", " ", "　", "\x85", "a", "Zoë", "it's", "7", "!?", "漢", "\x1c", "\x0b"]
    texts = ["".join(draw.choice(signs, draw.integers(0, 12))) for _ in range(3000)]
    ids, counts = tokens.Encoder(jobs.tokenizer_file()).encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [plain_ids(tokenizer, t)[:-1] for t in texts]


def test_low_memory_gives_the_same_tokens(spark, odd_docs):
    usual, careful = (
        tokens.encode_documents(odd_docs, jobs.tokenizer_file(), jobs.END_ID, low_memory=low).select("doc_id", "tokens").collect()
        for low in (False, True)
    )
    assert sorted(map(str, usual)) == sorted(map(str, careful))
