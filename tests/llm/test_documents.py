"""Near duplicates, decontamination, pages and conversations on made-up rows."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from littoral.llm import chat_format, decontamination, html_wrappers, near_duplicates

RNG = random.Random(8)
SCHEMA = "doc_id long, text string, class_id string"


def words(n):
    return ["".join(RNG.choices("abcdefghijklmnop", k=5)) for _ in range(n)]


def runs(text):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()


def test_classes_equal_brute_force(spark):
    base, passage = words(120), words(60)
    texts = [None, "", "", "one two", "One  two", " ".join(base)]
    for _ in range(25):
        changed = list(base)
        for place in RNG.sample(range(120), RNG.randint(1, 6)):
            changed[place] = "other"
        texts.append(" ".join(changed))
    texts += [" ".join(passage + words(RNG.randint(5, 40))) for _ in range(25)]
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [runs(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if (texts[a] or "") == (texts[b] or "") or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: find(i) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_rare_shingles_find_every_similar_pair_and_few_others(spark):
    """Texts a little too far from their common source must not meet all with all."""
    base = words(300)
    texts = []
    for _ in range(40):
        changed = list(base)
        for place in range(RNG.randint(0, 3), 300, 36):
            changed[place] = words(1)[0]
        texts.append(changed)
    for i in range(0, 40, 8):
        texts.append([*texts[i][:-1], "end"])
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").withColumn(
        "text_key", near_duplicates.text_key()).cache()
    keys = {r.text_key: r.id for r in docs.collect()}
    sets = near_duplicates.shingle_sets(docs)
    labelled = docs.selectExpr("text_key", "text_key AS label")
    found = {tuple(sorted((keys[r.a], keys[r.b])))
             for r in near_duplicates.rare_shingle_pairs(labelled, sets, 0.8).collect()}
    held = [runs(t) for t in texts]
    similar = {(a, b) for a, b in combinations(range(len(texts)), 2)
               if len(held[a] & held[b]) >= 0.8 * len(held[a] | held[b])}
    assert similar and similar <= found
    assert len(found) < 3 * len(texts)


def test_verbatim_and_paraphrased_items_are_found(spark):
    items = [" ".join(words(30)) + ". " + " ".join(words(6)) + "." for _ in range(10)]
    paraphrase = items[1].split()
    for place in range(0, 28, 4):
        paraphrase[place] = "changed"
    clean = [" ".join(words(200)) for _ in range(40)]
    texts = [f"{clean[0]} {items[0]} {clean[1]}", f"{clean[2]} {' '.join(paraphrase)}", None, "", *clean]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert decontamination.contaminated_documents(docs, bench.limit(0)).count() == 0
    assert decontamination.contaminated_documents(docs.limit(0), bench).count() == 0


def test_items_in_other_case_and_punctuation_are_found(spark):
    """The items are made up; É and Ñ need more than ASCII lower case."""
    items = [" ".join(f"{w}é" if i % 2 else f"ñ{w}" for i, w in enumerate(words(24))) + "." for _ in range(4)]
    texts = [" ".join(words(60) + [items[0].upper()] + words(60)),
             " ".join(words(60) + [f"«{w}»," for w in items[1].split()] + words(60)),
             *(" ".join(words(200)) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_no_short_paraphrase_is_lost():
    """Of made-up items of 16 to 20 words, half is replaced outside the answer; all count as leaks."""
    rng = np.random.default_rng(4)
    items = [words(RNG.randint(12, 16)) + words(4) for _ in range(200)]
    bench = decontamination.Benchmark.of([(i, " ".join(w), " ".join(w[-4:])) for i, w in enumerate(items)])
    vectors = rng.standard_normal((bench.other, decontamination.RANK))
    vectors *= rng.gamma(1.0, 1.0, (bench.other, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    texts = []
    for item in items:
        changed = list(item)
        for place in RNG.sample(range(len(item) - 4), len(item) // 2):
            changed[place] = "changed"
        texts.append(" ".join(words(RNG.randint(20, 40)) + changed + words(30)))
    found = decontamination.Matcher(bench, vectors).matches(pa.array(texts))
    assert set(found) == {(i, i) for i in range(200)}


def test_common_subsequence():
    masks = {1: 0b0001, 2: 0b1010, 3: 0b0100}
    assert decontamination.common_subsequence(masks, 4, [2, 9, 3, 1, 2]) == 3


def page(body):
    return f"<html><body><nav><a href='/'>Home</a></nav>{body}<footer>&copy; us</footer></body></html>"


def test_main_text_with_and_without_article_element(spark):
    plain = [f"<div id='top'>Site</div><div id='text'><p>{' '.join(words(40))} &amp; <b>bo</b>ld<p>end {i}</div>"
             for i in range(12)]
    rows = [(i, f"http://a.b/{i}", page(p)) for i, p in enumerate(plain)]
    rows += [(50, "http://c.d/", page("<article><h1>Head</h1><p>Two<br>lines</p>"
                                      "<div class='comments'>Nice</div></article><aside>More</aside>")),
             (51, None, None), (52, "http://c.d/2", ""), (53, "http://c.d/3", "<p>cut <b")]
    found = {r.page_id: r.text for r in html_wrappers.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[50] == "Head Two lines" and found[51] == found[52] == ""
    for i in range(12):
        assert found[i].endswith(f"& bold end {i}") and not found[i].startswith("Site") and "Home" not in found[i]


def test_pages_without_article_keep_their_text(spark):
    """Copies do not turn a page's text into template, and names like no-sidebar do not hide it."""
    texts = [" ".join(words(40)) for _ in range(5)]
    rows = [(i, f"http://copied.x/{i}", page(f"<div><p>{t}</p></div>")) for i, t in enumerate(texts) for _ in range(12)]
    rows += [(10 + i, f"http://named.x/{i}", page(f"<div class='no-sidebar'><p>{t}</p></div>").replace(
        "<body>", "<body class='has-header'>")) for i, t in enumerate(texts)]
    found = html_wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 65 and all(r.text == texts[r.page_id % 10] for r in found)


def extracted(*bodies):
    """Main text of each made-up page body, aligned with the first."""
    pages = [f"<html><body>{body}</body></html>" for body in bodies]
    slots = {}
    for page in set(pages):
        for place, same, chars in html_wrappers.slot_counts(page, pages[0]):
            old = slots.setdefault(place, {"place": place, "same": 0, "chars": 0})
            slots[place] = {"place": place, "same": old["same"] + same, "chars": old["chars"] + chars}
    wrapper = html_wrappers.induce(pages[0], list(slots.values()), len(set(pages)))
    return [html_wrappers.extract(page, pages[0], *wrapper) for page in pages]


def test_long_comments_and_footers_stay_outside():
    long = "<p>word after word</p>" * 200
    for around in (f"<div class='comments'>{long}</div>", f"<footer>{long}</footer>", f"<ul id='comment-list'>{long}</ul>"):
        for article in ("article", "div"):
            assert extracted(f"<{article}><p>Short story.</p></{article}>{around}") == ["Short story."]


def test_names_about_the_page_and_other_nouns_stay_inside():
    body = "<div class='no-sidebar has-header'><article><p class='share-price'>Shares fell</p><p>today.</p></article></div>"
    assert extracted(body) == ["Shares fell today."]


def test_deep_trees_and_many_siblings():
    deep = ["<div>" * 5_000 + f"<p>{text}</p>" + "<b>" * extra for text, extra in (("one", 0), ("two", 3))]
    assert extracted(*deep) == ["one", "two"]
    wide = ["<article><ul>" + "".join(f"<li><a>{i}</a></li>" for i in range(n)) + "</ul></article>" for n in (20_000, 19_990)]
    assert [len(text.split()) for text in extracted(*wide)] == [20_000, 19_990]


def test_match_is_the_largest():
    """Against every one-to-one match of small random trees that keeps labels, order and parents."""
    def tree(pick, depth):
        tag = pick.choice("uvw")
        inner = "".join(tree(pick, depth - 1) for _ in range(pick.randrange(4))) if depth else ""
        return f"<{tag}>{inner}</{tag}>"

    def largest(a, b):
        if a.label != b.label:
            return 0
        def rows(x, y):
            if not x or not y:
                return 0
            return max(rows(x[1:], y), rows(x, y[1:]), largest(x[0], y[0]) + rows(x[1:], y[1:]) if x[0].label == y[0].label else 0)
        return 1 + rows(a.children, b.children)

    pick = random.Random(8)
    for _ in range(200):
        a, b = (html_wrappers.parse(tree(pick, 2) + tree(pick, 2)) for _ in range(2))
        size, pairs = html_wrappers.match_trees(a, b)
        assert size == len(pairs) == largest(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == size


def test_parts_become_placeholders_and_texts_read_back(spark):
    schema = f"conv_id long, turn long, role string, parts {chat_format.PART_TYPE}"
    text = "a <|end|> </s>[INST] <\\| b"
    rows = [(1, 1, "assistant", [("text", text, None, None), ("text", None, None, None)]),
            (1, 0, "user", [("text", "see", None, None), ("image", None, "x.png", 2), ("audio", None, "y.wav", 3)]),
            (2, None, None, None)]
    out = chat_format.format_conversations(spark.createDataFrame(rows, schema))
    one, two = sorted(out.collect())
    assert [(a.kind, a.reference, a.tokens) for a in one.attachments] == [("image", "x.png", 512), ("audio", "y.wav", 75)]
    assert one.attachment_tokens == 587 and one.formatted.index("<|image:0|>") < one.formatted.index("<|audio:1|>")
    assert "</s>" not in one.formatted and "[INST]" not in one.formatted
    back = {r.conv_id: r for r in chat_format.read_back(out).collect()}
    assert back[1].learnt == text and [t.text for t in back[1].turns][1] == text
    assert [(t.role, t.text) for t in back[2].turns] == [("", "")] and two.loss == []


def test_control_strings_split_over_parts_stay_text(spark):
    """Texts made up to form control strings only once their parts are joined."""
    pieces = ["a <", "|end|", "> [INS", "T] </", "s>", None, "<|tu", "rn|>x"]
    parts = [{"kind": "text", "text": p, "reference": None, "units": None} for p in pieces]
    image = {"kind": "image", "text": None, "reference": "r", "units": 1}
    rows = [(1, 1, "user", parts), (1, 2, "assistant", [*parts, image, *parts])]
    out = chat_format.format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {chat_format.PART_TYPE}"))
    (row,), (back,) = out.collect(), chat_format.read_back(out).collect()
    text = "".join(p or "" for p in pieces)
    assert [(t.role, t.text) for t in back.turns] == [("user", text), ("assistant", f"{text}<|image:0|>{text}")]
    assert back.learnt == text * 2 and row.formatted.count("<|end|>") == 2
    assert not any(s in row.formatted for s in ("[INST]", "</s>"))
