"""URL rules, benchmark matches and source mixing on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from stagegate.llm import decontamination, source_mixing, url_filters

PAGES = "page_id bigint, url string, host string"


def judge_one(url, rules, otherwise):
    if not url or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else otherwise)


def test_verdicts_equal_trying_every_rule(spark):
    urls = ["http://Example.ORG/es/1", "https://a.b.example.org/en/123?x#y", "https://example.org/en/2", "x://com/fr/",
            "x://com/fr", "x://notcom/fr/1", "x://a.com/de/5", "http://u:p@a.com:80/de/", "org/", None, "", "a://b://c/d",
            "http://org", "http://a.org?/es/", "http://sub.dotted.net/p.q/r", "http://sub.dottedxnet/p.q/r",
            "http://host.de/a(b)[c]/x", "http://é.de/ü/1", "http://é.de/ü2", "http://a.b\n.org/x\ny", "http:///es/",
            "http://plain.io", "http://plain.io/deep/er", "http://org.example.com/fr/es/"] * 2
    rules = list(url_filters.DEFAULT_RULES) + [
        ("dotted.net", "/p.q/", "block"), ("host.de", "/a(b)[c]", "block"), ("é.de", "/ü", "block"),
        ("plain.io", "", "block"), ("plain.io", "/deep", "allow")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], PAGES)
    got = url_filters.judge_urls(pages, spark.createDataFrame(rules, url_filters.RULE_SCHEMA), "none").collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in got) == [
        (i, *judge_one(u, rules, "none")) for i, u in enumerate(urls)]


def test_no_pages_or_no_rules(spark):
    none = spark.createDataFrame([], url_filters.RULE_SCHEMA)
    assert url_filters.judge_urls(spark.createDataFrame([], PAGES), url_filters.default_rules(spark)).count() == 0
    row = url_filters.judge_urls(spark.createDataFrame([(None, "http://a.org/", "x")], PAGES), none).first()
    assert (row["page_id"], row["rule"], row["verdict"]) == (None, None, "allow")


def leaks_of(text, items, window):
    words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    hit, found = set(), set()
    for name, item in items:
        own = decontamination.split_words(item)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at:at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(str(name))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block_words", [2_000_000, 30])
def test_leaks_equal_brute_force(spark, block_words):
    rng = random.Random(2)
    words = ["a", "B", "c3", "é", "it's", "x-y"]
    items = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate([14, 12, 10, 3, 5, 0, 11, 300])]
    items += [(50, None), (51, items[0][1])]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(40)] + ["", None, "?!"]
    texts += [f"so {items[0][1]} and {items[1][1].upper()}, {items[7][1]}", "a " * 5000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.decontaminate(documents, benchmark, block_words=block_words).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in got) == [
        (i, *leaks_of(t, items, 10)) for i, t in enumerate(texts)]
    assert {r["doc_id"]: r["longest_match"] for r in got}[43] >= len(decontamination.split_words(items[7][1]))
    left = decontamination.clean_documents(documents, benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [r["doc_id"] for r in sorted(got) if not r["contaminated"]]


def test_leaks_without_an_id_go_and_clean_rows_stay(spark):
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(None, f"so {item}"), (None, "clean"), (3, item), (3, "clean too"), (3, None)]
    left = decontamination.clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                           spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([rows[1], *rows[3:]], left.schema).collect()))


def test_empty_benchmark_or_documents(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert not decontamination.decontaminate(documents, nothing).first()["contaminated"]
    assert decontamination.decontaminate(documents.limit(0), nothing).count() == 0


def wanted_targets(sizes, weights, share, most):
    total, fixed = share * sum(sizes), {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in fixed]
        level = (total - sum(fixed.values())) / max(1e-9, sum(weights[i % len(weights)] for i in rest))
        over = [i for i in rest if weights[i % len(weights)] * level > most * sizes[i]]
        if not over:
            return [fixed.get(i, weights[i % len(weights)] * level) for i in range(len(sizes))]
        fixed |= {i: most * sizes[i] for i in over}


def test_mix_meets_the_targets(spark):
    rng = random.Random(1)
    documents, names = [], ["b", "a", "", None, "é", "z", "Z"]
    for name, count in zip(names, [900, 60, 50, 40, 40, 300, 1]):
        documents += [(len(documents) + i, "w " * int(rng.lognormvariate(4, 1)), name, "clash") for i in range(count)]
    documents += [(5000, None, "a", "clash"), (5001, "", "only empty", "clash"), (None, "one two", "a", "clash")]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string, source string, size string")
    got = source_mixing.mix(frame).collect()
    assert len(got) == len(documents)
    got.sort(key=str)
    order = sorted({d[2] for d in documents if d[2] is not None}) + [None]
    size = {s: sum(len((d[1] or "").split()) for d in documents if d[2] == s) for s in order}
    for source, target in zip(order, wanted_targets([size[s] for s in order], (5, 2, 1), 1.5, 2)):
        rows = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in rows} == {size[source]}
        assert rows[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in rows) - target) <= max(10, 0.01 * target)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    assert sorted(source_mixing.mix(frame).collect(), key=str) == got
    taken = source_mixing.taken_documents(frame)
    assert taken.columns == [*frame.columns, "copy_number"]
    assert sum(len((r["text"] or "").split()) for r in taken.collect()) == sum(r["taken"] for r in got)
    assert source_mixing.mix(frame.limit(0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    """Within the shortest document's length, wherever copies allow it."""
    rng = random.Random(6)
    documents = [(s * 100 + i, "w " * rng.randint(20, 1500), f"s{s:02}", "") for s in range(30) for i in range(10)]
    got = source_mixing.mix(spark.createDataFrame(documents, "doc_id bigint, text string, source string, size string")).toPandas()
    for _, rows in got.groupby("source"):
        assert rows["copies"].between(0, 2).all()
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].min()


def test_newton_steps_reach_hard_targets():
    size, count = np.array([1.0, 50, 400, 1e6]), np.array([1000.0, 80, 9, 1])
    for part in (1e-4, 0.3, 1.0, 1.7, 1.9999):
        target = part * (size @ count)
        tilt = source_mixing.solve_tilt(size, count, target, 300.0, 2)
        rate = np.minimum(2, np.exp(np.minimum(tilt * size / (size + 300), 1)))
        assert (size * count) @ rate == pytest.approx(target, rel=1e-6)


def test_rule_for_a_whole_host_and_repeated_rules(spark):
    pages = spark.createDataFrame(list(enumerate(["http://plain.iox/io", "http://plain.io", "http://a.plain.io/x", "http://b.org/x/1"])),
                                  "page_id bigint, url string")
    rules = spark.createDataFrame([("Plain.io", "", "block"), ("b.org", "/x", "allow"), ("B.org", "/x", "block")],
                                  "host string, path string, verdict string")
    got = {r["page_id"]: r["verdict"] for r in url_filters.judge_urls(pages, rules).collect()}
    assert got == {0: "allow", 1: "block", 2: "block", 3: "block"}
