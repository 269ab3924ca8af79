"""Token ids against the public libraries, and decoding back."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from littoral.llm import byte_bpe, token_files

# Made up: texts with odd white space, several scripts and one long run without a space.
TEXTS = ["", None, " ", "a  b   c ", "it's the end\n\n of \xa0 it\t.", "日本語 é́ ñ", "x" * 3000,
         "<|endoftext|> is text", "the same words, the same words", "the same words, the same words"]
SCHEMA = "doc_id long, token_ids string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    with open(byte_bpe.rank_file(), "rb") as file:
        return byte_bpe.Vocabulary.parse(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                             special_tokens={})


def test_encoding_equals_library_and_decodes(spark, library):
    docs = spark.createDataFrame([(i, "clash", t) for i, t in enumerate(TEXTS)], SCHEMA)
    path = byte_bpe.rank_file()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode() and row.n_tokens == len(row.token_ids) // 4


def test_appends_and_edits_equal_a_new_encoding(vocabulary):
    rng = random.Random(3)
    pieces = [b"the", b"ing", b"e", b"th", b"\xc3\xa9", b"aaaa", b"1"]
    for _ in range(200):
        parts = [rng.choice(pieces) for _ in range(rng.randint(2, 12))]
        whole = b"".join(parts)
        grown = byte_bpe.PrefixEncoding(vocabulary, parts[0])
        for part in parts[1:]:
            grown.append(part)
        assert grown.last == byte_bpe.PrefixEncoding(vocabulary, whole).last
        start = rng.randrange(len(whole))
        stop = rng.randint(start, len(whole))
        grown.replace(start, stop, b"new")
        assert grown.ids() == byte_bpe.PrefixEncoding(vocabulary, whole[:start] + b"new" + whole[stop:]).ids()


def test_an_edit_leaves_far_prefixes_alone(vocabulary):
    long = byte_bpe.PrefixEncoding(vocabulary, b"abcdefgh" * 500)
    assert long.replace(10, 11, b"X") < 1000


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    docs = spark.createDataFrame([(9 - i, "clash", t) for i, t in enumerate(TEXTS)], SCHEMA)
    token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    rows = sorted(token_files.with_checksum(token_files.read_token_files(spark, str(tmp_path / "tokens"))).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.encode_texts(docs, byte_bpe.rank_file()).count() == 0
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE),
                                  str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
