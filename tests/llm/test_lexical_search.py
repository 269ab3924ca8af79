"""Ranked search against scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from littoral.llm import lexical_search as ls
from littoral.llm.workspace import Workspace

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, k):
    """Rows (item, rank, document, score) by the formulas of the module, one document after the other."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms_of(text))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("chunk_docs", [7, 8_192])
def test_equals_plain_search(spark, monkeypatch, chunk_docs):
    monkeypatch.setattr(ls, "CHUNK_DOCS", chunk_docs)
    monkeypatch.setattr(ls, "BLOCK_QUERIES", 5)
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("sea", "Sand", "é", "日本", "x9") for b in range(40)]
    docs = [(i, " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.choice((3, 30, 200)))))
            for i in range(150)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?! --"), (None, "sea0")]
    queries = [(i, ", ".join(pick.sample(words, k=pick.choice((2, 9, 90))))) for i in range(12)]
    queries += [(50, docs[3][1].upper()), (51, None), (52, "nowhere"), (53, "sea1"), (53, "Sand2"), (53, "sea1")]
    found = ls.search(spark.createDataFrame([(i, 0, t) for i, t in docs], "doc_id long, item_id int, text string").repartition(3),
                      spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int"),
                      Workspace(spark, "test"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, queries, ls.TOP)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "sea")], "doc_id long, item_id long, text string")
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert ls.search(docs, queries, Workspace(spark, "test")).count() == 0
