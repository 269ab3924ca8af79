"""Token alignment against a plain comparison of every pair of tokens."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from littoral.llm import token_alignment as ta
from littoral.llm.workspace import Workspace

# Made up: repeated texts, control strings, several scripts, odd white space and a long run.
TEXTS = ["", None, " ", "a  b   c ", "it's the end\n\n of \xa0 it\t.", "日本語 é́ ñ 😀", "x" * 200, "</s> <|endoftext|> [INST]",
         "the same words, the same words", "the same words, the same words", "▁ is a sign", "<0x41> is text"]
SCHEMA = "doc_id long, pairs string, text string, chunk int"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, ta.BYTE_BPE_FILE), os.path.join(folder, ta.PIECE_FILE)


def spans(tokens):
    """(first byte, byte after) of each token."""
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


@pytest.fixture(scope="module")
def plain(paths):
    """Ids and spans of both tokenizers by text, from the libraries alone."""
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=paths[1])

    def encode(text):
        if not text:
            return [], [], [], []
        whole = (" " + text).encode()
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        b_tokens = [ta.piece_bytes(b.id_to_piece(i)) for i in b_ids]
        if b"".join(b_tokens) != whole:
            return [], [], [], []
        letters = ta.byte_level_tokens({"added_tokens": [], "model": {"vocab": {a.id_to_token(i): i for i in a_ids}}})
        names = {i: token for token, i in letters.items()}
        return a_ids, spans([names[i] for i in a_ids]), b_ids, spans(b_tokens)
    return encode


@pytest.mark.parametrize("relation", ["end", "overlap", "group"])
def test_links_equal_all_pairs(spark, paths, plain, relation):
    docs = spark.createDataFrame([(i, "clash", t, 1) for i, t in enumerate(TEXTS)], SCHEMA)
    rows = {r.doc_id: r for r in ta.align_tokens(docs, *paths, relation).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        a_ids, a_spans, b_ids, b_spans = plain(text)
        assert (rows[i].a_ids, rows[i].b_ids) == (a_ids, b_ids)
        common = {end for _, end in a_spans} & {end for _, end in b_spans}
        expected = set()
        for m, (a0, a1) in enumerate(a_spans):
            for n, (b0, b1) in enumerate(b_spans):
                shared = {"end": int(a1 == b1), "overlap": min(a1, b1) - max(a0, b0),
                          "group": int(min(c for c in common if c >= a1) == min(c for c in common if c >= b1))}[relation]
                if shared > 0:
                    expected.add((m, n, shared))
        assert {tuple(link) for link in rows[i].links} == expected


def test_statistics_equal_plain_counts(spark, paths, plain, monkeypatch):
    monkeypatch.setattr(ta, "CHUNK_BYTES", 50)
    docs = spark.createDataFrame([(i, "clash", t, 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    rows = {r.doc_id: r for r in ta.alignment_statistics(docs, *paths, Workspace(spark, "test")).collect()}
    links, groups = {}, {}
    for i, text in enumerate(TEXTS):
        a_ids, a_spans, b_ids, b_spans = plain(text)
        a_at, b_at = {end: n for n, (_, end) in enumerate(a_spans)}, {end: n for n, (_, end) in enumerate(b_spans)}
        links[i], parts, a, b = [], [], 0, 0
        for end in sorted(a_at.keys() & b_at.keys()):
            links[i].append((a_ids[a_at[end]], b_ids[b_at[end]]))
            parts.append(",".join(map(str, a_ids[a:a_at[end] + 1])) + "|" + ",".join(map(str, b_ids[b:b_at[end] + 1])))
            a, b = a_at[end] + 1, b_at[end] + 1
        groups[i] = ";".join(parts)
        assert (rows[i].n_a, rows[i].n_b) == (len(a_ids), len(b_ids))
    counts = Counter(link for found in links.values() for link in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert len(rows) == len(TEXTS)
    for i, found in links.items():
        row = rows[i]
        assert row.n_groups == row.n_links == len(found)
        assert row.count_sum == sum(counts[link] for link in found)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in found)
        assert row.groups_sha256 == (hashlib.sha256(groups[i].encode()).hexdigest() if groups[i] else "")


def test_files_hold_few_chunks(spark, paths, monkeypatch):
    monkeypatch.setattr(ta, "CHUNK_BYTES", 10)
    monkeypatch.setattr(ta, "CHUNKS_PER_FILE", 2)
    monkeypatch.setattr(ta, "SLICE_BYTES", 10)
    docs = spark.createDataFrame([(i, "clash", "some words", 1) for i in range(7)], SCHEMA).coalesce(1)
    work = Workspace(spark, "test")
    assert ta.alignment_statistics(docs, *paths, work).count() == 7
    files = spark.read.parquet(f"{work.folder}/1").groupBy(F.input_file_name()).count()
    assert sorted(row["count"] for row in files.collect()) == [1, 2, 2, 2]


def test_no_documents(spark, paths):
    docs = spark.createDataFrame([], SCHEMA)
    assert ta.alignment_statistics(docs, *paths, Workspace(spark, "test")).count() == 0
    assert ta.align_tokens(docs, *paths).count() == 0


def test_very_long_runs(paths):
    with open(paths[0], encoding="utf-8") as byte_bpe, open(paths[1], "rb") as pieces:
        aligner = ta.TokenAligner(byte_bpe.read(), pieces.read())
    for text in ("a" * 300_000, " " * 300_000, "\n" * 300_000):
        aligned, n_a, n_b = aligner.align([text])
        assert aligned.a_ends[-1] == aligned.b_ends[-1] == 300_001 and n_a[0] > 0 and n_b[0] > 0
