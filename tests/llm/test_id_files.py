"""Token id files against the tokenizer itself, on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import functions as F

from geomarts.llm.idfiles import Encoder, pack, read_id_files, unpack, write_id_files
from geomarts.llm.jobs import write_token_ids


def vocabulary(name: str = "word_bpe_49k.json") -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def expected_ids(texts: list[str | None], name: str = "word_bpe_49k.json") -> list[list[int]]:
    own = tokenizers.Tokenizer.from_buffer(vocabulary(name))
    own.encode_special_tokens = True
    return [[*own.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_numbers_of_all_lengths_return():
    rng = np.random.default_rng(1)
    numbers = (rng.integers(0, 1 << 32, 5000) >> rng.integers(0, 32, 5000)).astype(np.uint32)
    numbers[:6] = [0, 255, 256, 65535, 65536, (1 << 32) - 1]
    starts = np.concatenate([[0, 0, 1], np.sort(rng.integers(1, 5000, 300)), [5000, 5000]])
    control, data = pack(numbers, starts)
    assert len(control) == len(starts) - 1
    assert np.array_equal(unpack(control, data, np.diff(starts)), numbers)
    assert np.array_equal(unpack(control.slice(40), data.slice(40), np.diff(starts[40:])), numbers[starts[40] :])


def test_words_encoded_once_give_the_ids_of_whole_texts():
    texts = ["The cat's  hat, THE\tCAT.", " \x0b\x0c\r\n", None, "ΟΔΟΣ ΟΔΟΣ é ́x", "a b c　漢字", "x" * 3000 + " x", "<|endoftext|> 12 it'll", "can't\x85stop\x1fnow"]
    encoder = Encoder(vocabulary(), by_word=True)
    for _ in range(2):
        ids, starts = encoder.encode(pa.array(texts, pa.string()), 1)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected_ids(texts)
    whole = Encoder(vocabulary("byte_bpe_50k.json"), by_word=False).encode(pa.array(texts, pa.string()), 1)
    assert [whole[0][a:b].tolist() for a, b in zip(whole[1], whole[1][1:])] == expected_ids(texts, "byte_bpe_50k.json")


def test_files_hold_documents_in_order(spark, odd_docs, tmp_path):
    write_id_files(odd_docs.repartition(5), vocabulary(), str(tmp_path / "ids"))
    found = read_id_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    rows = sorted(((r.doc_id is not None, r.doc_id or 0), r.text) for r in odd_docs.where("text is not null").union(odd_docs.where("text is null").fillna("")).collect())
    expected = expected_ids([text for _, text in rows])
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == [0, *np.cumsum([len(own) for own in expected])[:-1]]
    numbers = [r.id for r in spark.read.parquet(str(tmp_path / "ids/ranks")).orderBy("number").collect()]
    often = np.bincount(np.concatenate(expected))
    assert numbers == sorted(np.flatnonzero(often).tolist(), key=lambda i: (-often[i], i))


def test_an_empty_table_gives_no_documents(spark, odd_docs, tmp_path):
    write_id_files(odd_docs.limit(0), vocabulary(), str(tmp_path / "ids"))
    assert read_id_files(spark, str(tmp_path / "ids")).count() == 0


def test_checksums_of_written_ids(spark, tmp_path):
    texts = [None, "One two", "three"]
    spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in write_token_ids(spark, str(tmp_path)).orderBy("doc_id").collect()]
    ids = expected_ids(texts[::-1])
    sums = [zlib.crc32(np.array(own, "<u4").tobytes()) for own in ids]
    assert found == [(7 + i, sum(map(len, ids[:i])), len(own), sums[i]) for i, own in enumerate(ids)]
