"""Operators that learn from or balance a whole corpus.

All texts, names and addresses here are made up for the tests.
"""

import random
import re
from collections import defaultdict

import numpy as np

from strata.llm import pii_surrogates, source_mix, toxicity, url_templates

WORDS = "river stone light morning garden window paper silver quiet yellow market bridge winter candle".split()


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(1500):
        words, toxic = rng.choices(WORDS, k=40), i % 4 == 0
        if toxic:  # invented insults that only the labels can teach
            words[rng.randrange(40)] = "grobnak" + rng.choice(["", "s", "ling", "ish"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic if rng.random() > 0.03 else not toxic)))
    rows += [(9001, None), (9002, ""), (None, "river"), (9001, "grobnak")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id bigint, toxic int")
    got = toxicity.score_documents(docs, marks).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 9000]
    assert 200 < len(held) < 400
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.97
    assert toxicity.score_documents(docs, marks.limit(0)).count() == len(rows)


def test_shouting_is_judged_over_the_whole_text():
    calm, loud = "quiet river " * 1000, "LOUD RIVER " * 5000
    shouts = [toxicity.pattern_votes(t, set())[2] for t in (calm, loud, calm + loud, loud + calm * 9)]
    assert shouts == [False, True, True, False]


def test_label_model_discounts_copied_voters():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.3
    noisy = lambda hit, false: np.where(truth, rng.random(4000) < hit, rng.random(4000) < false)
    good, other, weak = noisy(0.8, 0.02), noisy(0.7, 0.05), noisy(0.5, 0.3)
    label = np.where(rng.random(4000) < 0.03, ~truth, truth)
    votes = np.column_stack([good, other, *[weak] * 6])
    posterior = toxicity.label_posteriors(votes, label.astype(float))
    assert np.mean((posterior > 0.5) == truth) > 0.96


def test_mix_meets_targets_of_repeated_redistribution(spark):
    rng = random.Random(3)
    sizes = {"a": 30, "b": 400, "B": 100, None: 60, "é": 200, "empty": 3}
    rows = [(n * 1000 + i, s, " ".join(["w"] * rng.randrange(1, 60)) if s != "empty" else None)
            for n, (s, count) in enumerate(sizes.items()) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = source_mix.mix_report(docs).collect()
    total = defaultdict(int)
    for _, s, t in rows:
        total[s] += len((t or "").split())
    order = sorted((s for s in total if s is not None), key=lambda s: s.encode()) + [None]
    weight = dict(zip(order, [3, 1, 2] * 2, strict=True))
    want, capped = {}, set()
    while True:  # clamp and share the excess again until all fit
        room = 1.5 * sum(total.values()) - sum(2 * total[s] for s in capped)
        free = [s for s in order if s not in capped]
        want = {s: 2 * total[s] if s in capped else room * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if want[s] > 2 * total[s]}
        if not over:
            break
        capped |= over
    source, taken = {i: s for i, s, _ in rows}, defaultdict(int)
    for r in got:
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 and r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 1 for s in order)
    assert sorted(got) == sorted(source_mix.mix_report(docs.repartition(3)).collect())
    words = sum(len((r.text or "").split()) for r in source_mix.mixed_documents(docs).collect())
    assert words == sum(taken.values())
    assert source_mix.mix_report(docs.limit(0)).count() == 0


def test_surrogates_keep_kind_and_coreference(spark):
    rows = [(1, "Write to anna.berg@post.example or call +1 (643) 555-5742. Mrs. Anna Berg, 10.2.3.4."),
            (2, "anna.berg@post.example 4111111111111111!! г-жа Анна"), (3, "Nothing here, version 2.0."), (4, None),
            (5, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, variant string")
    got = {r.doc_id: r for r in pii_surrogates.replace_personal_data(docs, "key", count_col="n").collect()}
    assert [got[i].n for i in (1, 2, 3, 4, 5)] == [4, 3, 0, 0, 0]
    assert [got[i].text for i in (3, 4, 5)] == [t for _, t in rows[2:]] and got[1].variant == "x"
    made = re.fullmatch(r"Write to ([a-z]{4}\.[a-z]{4}@[a-z]{4}\.[a-z]{7}) or call \+1 \(\d{3}\) \d{3}-\d{4}\. "
                        r"Mrs\. ([A-Z][a-z]+na) ([A-Z][a-z]+na), \d+\.\d+\.\d+\.\d+\.", got[1].text)
    assert made and re.fullmatch(re.escape(made[1]) + r" \d{16}!! г-жа [А-Я][а-я]+на", got[2].text)
    assert not any(v in got[1].text + got[2].text for v in ("anna", "Berg", "555-5742", "10.2.3.4", "4111", "Анна"))
    assert pii_surrogates.replace_personal_data(docs.limit(0), "key").count() == 0


def test_number_before_an_address_is_replaced_apart(spark):
    docs = spark.createDataFrame([(1, "+1 (643) 555-5742 192.168.100.12")], "doc_id bigint, text string")
    got = pii_surrogates.replace_personal_data(docs, "key", count_col="n").first()
    assert got.n == 2 and "100.12" not in got.text


def test_colliding_surrogates_move_on(spark, monkeypatch):
    # With few different surrogates, first tries must collide.
    from pyspark.sql import functions as F
    monkeypatch.setattr(pii_surrogates, "surrogate", lambda kind, value, variant, key: F.concat(
        F.lit("10.0.0."), (F.crc32(F.concat_ws("|", value, variant).cast("binary")) % 60).cast("string")))
    values = [f"10.0.0.{i}" for i in range(25)]
    docs = spark.createDataFrame([(i, f"{v} and {values[0]}") for i, v in enumerate(values)], "doc_id bigint, text string")
    texts = [r.text.split(" and ") for r in pii_surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert len({a for a, _ in texts}) == 25 and len({b for _, b in texts}) == 1
    assert not {a for a, _ in texts} & set(values) and texts[0][0] == texts[0][1]


def test_url_rules_and_learned_templates(spark):
    urls = {1: "https://a.example.ORG/es/1", 2: "http://example.org/en/15", 3: "http://x.org/es/1", 4: "http://x.com/de/1",
            5: "http://x.com?q=/fr/", 6: None, 7: "no scheme/fr/", 8: "http://notexample.org/es/", 9: "http://x.org"}
    pages = {i: u for i, u in urls.items()}
    pages |= {100 + i: f"http://s{i % 3}.example.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(200)}
    pages |= {400 + i: f"http://new.net/{'de' if i % 2 else 'fr'}/{i}" for i in range(20)}
    docs = spark.createDataFrame(list(pages.items()), "page_id bigint, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(docs).collect()}
    assert sorted(got) == sorted(pages)
    assert [got[i].rule for i in range(1, 10)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None,
                                                   None, "org/", None]
    assert [(got[i].host, got[i].path) for i in (1, 5, 6, 7)] == [("a.example.org", "/es/1"), ("x.com", ""), ("", ""),
                                                                  ("", "")]
    # An unknown host follows what its templates mostly are elsewhere.
    assert {got[400 + i].verdict for i in range(1, 20, 2)} == {"block"}
    assert {got[400 + i].verdict for i in range(0, 20, 2)} == {"allow"}
    assert url_templates.judge_urls(docs.limit(0)).count() == 0


def test_branches_without_labels_follow_their_host(spark):
    rule = url_templates.Rule
    rules = [rule("good.test", "/a/", "allow"), rule("good.test", "/b/", "allow"), rule("bad.test", "/", "block"),
             rule("mixed.test", "/ads/", "block"), rule("mixed.test", "/news/", "allow")]
    urls = [f"http://{host}/{folder}/{i}" for i in range(30) for host, folder in [
        ("www.good.test", "a"), ("www.good.test", "b"), ("www.good.test", "new"), ("www.bad.test", "new"),
        ("few.good.test", "new"), ("www.mixed.test", "news")]]
    urls += [f"http://www.mixed.test/ads/{i}" for i in range(3)] + ["http://www.mixed.test/other/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {(r.host, r.template): r for r in url_templates.judge_urls(pages, rules).collect()}
    # Elsewhere this template is always blocked; the host's other branches never are.
    assert got["www.good.test", "/new/*"].rule is None and got["www.good.test", "/new/*"].p_block < 0.2
    # A host without labels follows its domain.
    assert got["few.good.test", "/new/*"].p_block < 0.2
    # A branch unlike its siblings keeps its own share.
    assert got["www.mixed.test", "/ads/*"].p_block > 2 * got["www.mixed.test", "/other/*"].p_block


def test_variable_segments_below_variable_ones(spark):
    names = [f"{a}{b}" for a in WORDS for b in "xyz"]
    paths = [f"/user/{n}/{n[::-1]}{k}/edit" for n in names for k in "ab"]
    paths += [f"/user/{n}" for n in names] + ["", "/about", "/about/team"]
    shapes = spark.createDataFrame([("h.test", p.split("/")) for p in paths] + [("i.test", ["", "user", "anna", "b"])],
                                   "host string, shape array<string>")
    got = {(r.host, "/".join(r.shape)): r.template for r in url_templates.template_tree(shapes).collect()}
    assert len(got) == len(paths) + 1
    assert {got["h.test", p] for p in paths} == {"/user/*/*/edit", "/user/*", "", "/about", "/about/team"}
    assert got["i.test", "/user/anna/b"] == "/user/anna/b"


def test_whole_names_and_their_later_mentions(spark):
    names = ["Mrs O'Brien", "Mr. McDonald", "Frau Anna Müller-Schmidt", "Herr Jan Peter Berg", "Herr Dr. Karl von der Heide",
             "Mr. J. R. Smith", "Madame d'Arcy"]
    texts = [f"Then {n} left." for n in names]
    texts += ["Ms Anna Berg came. Berg said that Anna's dog likes Bergen.", "Berg is a place here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in pii_surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    made = "[A-Z][a-z]{8,}"
    want = [f"Mrs {made}", rf"Mr\. {made}", f"Frau {made} {made}-{made}", f"Herr {made} {made} {made}",
            rf"Herr Dr\. {made} von der {made}", rf"Mr\. {made} {made} {made}", f"Madame {made}"]
    for text, name in zip(got, want, strict=False):
        assert re.fullmatch(f"Then {name} left\\.", text), text
    again = re.fullmatch(rf"Ms ({made}) ({made}) came\. ({made}) said that ({made})'s dog likes Bergen\.", got[-2])
    assert again and again[1] == again[4] and again[2] == again[3]
    assert got[-1] == texts[-1]


def test_numbers_in_common_formats(spark):
    numbers = ["+33 1 23 45 67 89", "+61 2 1234 5678", "030 1234567", "01 23 45 67 89", "555 123 4567",
               "3782 822463 10005", "3782-822463-10005"]
    texts = [f"See {n}, please." for n in numbers] + ["The end.97.51.17.173 answered."]
    kept = ["On 01 02 2024 or 2024-01-02.", "Version 1.2.3 has 10 000 000 users.", "Sum: 5 + 1 2 34."]
    docs = spark.createDataFrame(list(enumerate(texts + kept)), "doc_id bigint, text string")
    got = pii_surrogates.replace_personal_data(docs, "key", count_col="n").orderBy("doc_id").collect()
    assert [r.n for r in got] == [1] * len(texts) + [0] * len(kept)
    for row, number in zip(got, numbers, strict=False):
        assert number not in row.text
        assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", f"See {number}, please.")
    assert re.fullmatch(r"The end\.(\d+\.){3}\d+ answered\.", got[len(numbers)].text) and "97.51" not in got[len(numbers)].text


def test_only_pure_labels_block_their_neighbours(spark):
    rule = url_templates.Rule
    rules = [rule("test", "/ads/", "block"), rule("test", "/news/", "allow")]
    urls = [f"http://mixed.test/ads/{i}" for i in range(300)] + [f"http://mixed.test/news/{i}" for i in range(10)]
    urls += [f"http://pure.test/ads/{i}" for i in range(60)]
    urls += [f"http://{host}.test/other/{i}" for i in range(5) for host in ("mixed", "pure")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {(r.host, r.template): r.verdict for r in url_templates.judge_urls(pages, rules).collect()}
    assert got["pure.test", "/other/*"] == "block" and got["mixed.test", "/other/*"] == "allow"
