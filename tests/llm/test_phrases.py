"""Collocations against counting every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from stagegate.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, f string"


def brute(rows, top, least, share):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        replaced = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * a >= share * f[p[i:j]]}
        found = []
        for p, a in candidates.items():
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in replaced:
                found.append((-score, -a, " ".join(p).encode(), a, f[p[:cut]], f[p[cut:]], n, score))
        result += [(lang, rank, r[2].decode(), *r[3:]) for rank, r in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def some_rows(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12)] + ["Öl", "ÉTÉ", "x'y", " ", "A"]
    fixed = ["new york city", "at the end of the day", "w1 w2 w3 w4 w5", "The the the the"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ",", "\t"])
                        for _ in range(rng.randint(0, 40)))
        rows.append((i, rng.choice([text, text, text.upper(), text.replace(" ", "\n", 3)]),
                     rng.choice(["en", "en", "en", "de", None, "und"]), "clash", "clash"))
    return rows + [(None, None, None, "", ""), (7, "", "fr", "", ""), (8, "a b " * 5000, "fr", "", ""), (8, "one", "xx", "", "")]


def test_phrases_equal_brute_force(spark):
    rows = some_rows(4)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for top, least, share in ((2000, 5, 80), (12, 5, 80), (3, 30, 60)):
        got = phrases.collocations(documents, top, least, share).collect()
        assert sorted(map(tuple, got)) == brute(rows, top, least, share)


def test_further_rounds_for_languages_with_few_kept_phrases(spark):
    """The best pairs all lie within longer phrases, so the first goal is too high."""
    rows = [(i, ", ".join(f"a{j} b{j} c{j} d{j}" for j in range(20)) + ", " + " ".join(f"e{(i * j) % 7}" for j in range(9)),
             "en", "", "") for i in range(40)]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 25, 10, 80).collect()
    assert sorted(map(tuple, got)) == brute(rows, 25, 10, 80)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
