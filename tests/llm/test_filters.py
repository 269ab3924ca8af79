"""Classifier, rules, languages, URLs: small made-up inputs with known answers."""

import random

import pytest

from littoral.llm import language_id, quality_classifier, quality_rules, url_filters

SCHEMA = "doc_id long, source string, text string, score string"
RNG = random.Random(5)


def words(n, letters="abcdefghijklmnop"):
    return " ".join("".join(RNG.choices(letters, k=RNG.randint(2, 8))) for _ in range(n))


def test_classifier_separates_junk_and_scores_odd_rows(spark):
    rows = [(i, "s", words(80) if i % 2 else "### BUY $$$ " * 30, "clash") for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, None, None, None), (101, "s", "", None), (101, "s", "", None)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(docs, labels).collect()
    assert len(scores) == 63 and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scores if 40 <= r.doc_id < 60)


def test_classifier_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "s", "some text", "x")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_classifier.quality_scores(docs, none).collect()] == [0.5]
    assert quality_classifier.quality_scores(docs.limit(0), none).count() == 0


def test_rule_counts(spark):
    text = "a b c\na b c\n \nx #% y"
    docs = spark.createDataFrame([(1, "s", text, "x"), (2, None, None, None), (2, None, None, None)], SCHEMA)
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    one = rows[1]
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (9, 10, 2, 1, 6)
    assert one.base_failed and not one.kept and rows[2].n_words == 0 and rows[2].base_failed
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_boilerplate_documents_go_and_copies_stay(spark):
    common = words(60)
    rows = [(i, "s", f"{common}\n{words(3)}", "x") for i in range(20)]
    copies = [(100 + i, "s", copied, "x") for copied in [words(70)] for i in range(20)]
    kept = {r.doc_id for r in quality_rules.judge_quality(
        spark.createDataFrame(rows + copies, SCHEMA)).filter("kept").collect()}
    assert kept >= {100 + i for i in range(20)}, "exact copies are one document"
    assert len(kept & set(range(20))) == 1, "one document keeps the common line"


def test_texts_lose_their_boilerplate_lines(spark):
    own = [words(60) for _ in range(12)]
    rows = [(i, "s", f"{{\n{text}\n\n  All Rights reserved\n}}\n", "x") for i, text in enumerate(own)]
    docs = spark.createDataFrame([*rows, (None, "s", rows[0][2], "y"), (50, "s", None, "z")], SCHEMA)
    judged = quality_rules.judge_quality(docs).collect()
    cleaned = {f"{{\n{text}\n\n}}\n" for text in own}
    assert len(judged) == 14 and sum("Rights" in (r.text or "") for r in judged) in (1, 2), "one text keeps the line"
    assert len({r.text for r in judged} & cleaned) == 11
    passed = quality_rules.clean_documents(docs)
    assert passed.columns == docs.columns and passed.count() == 13
    assert {r.text for r in passed.collect()} == {r.text for r in judged if r.kept}


def test_a_passage_is_as_common_in_a_large_host_as_in_a_small_one(spark):
    passage = words(20)
    rows = [(i, host, f"{words(60)}\n{passage}" if i < 12 else words(60), "x")
            for host, size in (("small", 20), ("large", 900)) for i in range(size)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).filter("removed_share > 0")
    assert judged.count() == 2 * 11


def test_languages(spark):
    rows = [(i, ("one", "two")[i % 2], words(30, "abcdefg" if i % 2 else "tuvwxyz"), "x") for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None, None, None), (101, None, "12 %", None)], SCHEMA)
    taught = docs.filter("doc_id < 60").withColumnRenamed("source", "lang")
    found = {r.doc_id: r for r in language_id.predict_languages(docs, taught, reject_share=0).collect()}
    assert all(found[i].lang_pred == ("one", "two")[i % 2] for i in range(60, 80))
    assert [(found[i].lang_pred, found[i].score) for i in (100, 101)] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in language_id.predict_languages(docs, taught.limit(0)).collect()} == {"und"}


def test_rare_language_is_learnt_beside_copies(spark):
    """One text is copied thousands of times; the rare language has six texts."""
    rows = [("one", words(30, "abcdefg"))] * 4000 + [("one", words(30, "abcdefg")) for _ in range(700)]
    rows += [("two", words(30, "hijklmn")) for _ in range(700)] + [("rare", words(30, "tuvwxyz")) for _ in range(6)]
    docs = spark.createDataFrame([(0, words(30, "tuvwxyz")), (1, words(30, "hijklmn")), (2, words(30, "abcdefg"))],
                                 "doc_id long, text string")
    found = language_id.predict_languages(docs, spark.createDataFrame(rows, "lang string, text string"), reject_share=0)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "rare", 1: "two", 2: "one"}


@pytest.mark.parametrize(("url", "host", "rule", "verdict"), [
    ("http://A.example.ORG/en/12?x", "a.example.org", "example.org/en/1", "block"),
    ("http://a.example.org/en/2", "a.example.org", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "org/", "allow"),
    ("x://shop.com/de/#a", "shop.com", "com/de/", "block"),
    ("http://org", "org", None, "allow"),
    ("http://www.casino-x.net/", "www.casino-x.net", None, "block"),
    ("http://casinos.net/casino", "casinos.net", None, "allow"),
    ("no scheme", "", None, "allow"), (None, "", None, "allow")])
def test_url_verdicts(spark, url, host, rule, verdict):
    rows = url_filters.judge_urls(spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")).collect()
    assert [(r.host, r.rule, r.verdict) for r in rows] == [(host, rule, verdict)] * 2


def test_rules_found_by_token_equal_every_rule_run_on_every_url(spark):
    """Made-up URLs and rules, some without a letter or digit to look them up by."""
    parts = ["shop", "news", "бг", "a-b", "x1", "de", "en"]
    urls = [f"http://{'.'.join(RNG.choices(parts, k=2))}.{RNG.choice(['org', 'com', 'бг'])}/{'/'.join(RNG.choices(parts, k=3))}"
            for _ in range(300)]
    prefixes = {"бг/": "block", "бг.com/бг/": "allow", "org/de/": "block", "com/": "allow", "shop.com/x1/d": "block",
                "news.org/a-b/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = url_filters.rule_table(spark, [url_filters.prefix_rule(p, v) for p, v in prefixes.items()])
    for row in url_filters.judge_urls(pages, table).collect():
        fits = [p for p in prefixes for host, _, path in [p.partition("/")]
                if f".{row.host}".endswith(f".{host}") and row.path.startswith(f"/{path}")]
        best = max(fits, key=len, default=None)
        assert (row.rule, row.verdict) == (best, prefixes.get(best, "allow")), row
    assert {r.verdict for r in url_filters.judge_urls(pages, url_filters.rule_table(spark, [])).collect()} == {"allow"}
