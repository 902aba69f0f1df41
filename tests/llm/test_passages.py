"""Repeated lines and repeated passages against brute force, on texts made up for the tests."""

import random

from stagegate.llm import line_dedup, sentence_dedup

SCHEMA = "doc_id bigint, text string, cut string, place string"


def brute_lines(rows, run_lines, line_words):
    """Texts without lines that a run seen earlier covers."""
    seen, places = set(), []
    for doc_id, text, *_ in rows:
        places += [(doc_id, i, [(j, x) for j, x in enumerate((text or "").split("\n")) if x.strip()]) for i in [0]]
    gone = {}
    for doc_id, _, lines in places:
        drop = gone.setdefault(doc_id, set())
        for at in range(len(lines)):
            for size in {1, run_lines}:
                run = tuple(x for _, x in lines[at:at + size])
                if len(run) < size or (size == 1 < run_lines and len(run[0].split()) < line_words):
                    continue
                if (size, run) in seen:
                    drop |= {j for j, _ in lines[at:at + size]}
                seen.add((size, run))
    return {d: t if not gone[d] else "\n".join(x for j, x in enumerate(t.split("\n")) if j not in gone[d])
            for d, t, *_ in rows}, gone


def some_rows(seed):
    rng = random.Random(seed)
    lines = ["a", "b", "long line one", "another long line", "", "  ", "c d", "é ü ñ ß", "x"]
    texts = ["\n".join(rng.choice(lines) if rng.random() < 0.7 else f"only {rng.random()}" for _ in range(rng.randint(1, 12)))
             for _ in range(60)]
    texts += [None, "", "\n\n", texts[3], texts[3], "same\n" * 500]
    return [(i * 2, t, "clash", "clash") for i, t in enumerate(texts)]


def test_lines_equal_brute_force(spark):
    for run_lines in (2, 3):
        rows = some_rows(run_lines)
        documents = spark.createDataFrame(rows, SCHEMA)
        want, gone = brute_lines(rows, run_lines, 3)
        got = line_dedup.remove_repeated_lines(documents, run_lines, 3).collect()
        assert {r["doc_id"]: r["text"] for r in got} == want
        assert {r["doc_id"]: r["n_removed"] for r in got} == {d: len(g) for d, g in gone.items()}
        left = line_dedup.without_repeated_lines(documents, run_lines, 3)
        assert left.columns == documents.columns
        assert {r["doc_id"] for r in left.collect()} == {d for d in want if not gone[d] or want[d].strip()}


def test_lines_of_odd_tables(spark):
    rows = [(None, "one two three\nx", "", ""), (None, "y\none two three", "", ""), (1, "one two three", "", ""),
            (1, "one two three", "", "")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 and sum(r["n_removed"] for r in got) == 3
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_passages(rows, span=2, few=10, many=25):
    """Texts without sentences of any run, however long, that was seen earlier."""
    seen, result = set(), {}
    for doc_id, text, *_ in rows:
        pieces = sentence_dedup.BREAK.split(text or "")
        sentences, drop = pieces[::2], set()
        for at in range(len(sentences)):
            words, run, repeated = 0, 0, at
            for end in range(at + 1, len(sentences) + 1):
                words += len(sentences[end - 1].split())
                run = hash((run, sentences[end - 1]))
                if sentences[at].split() and (words >= many or (end - at >= span and words >= few)):
                    repeated = end if run in seen else repeated
                    seen.add(run)
            drop |= set(range(at, repeated))
        result[doc_id] = text if not text else "".join(p for i, p in enumerate(pieces) if i // 2 not in drop)
    return result


def test_passages_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(500)]

    def sentence():
        return " ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) + rng.choice([".", "!", "?", "..."])

    shared = [" ".join(sentence() for _ in range(5)) for _ in range(4)]
    texts = []
    for _ in range(50):
        own = [sentence() for _ in range(rng.randint(0, 8))]
        own.insert(rng.randint(0, len(own)), rng.choice(shared))
        texts.append(rng.choice([" ", "\n", "\n\n"]).join(own))
    texts += [None, "", " \n", texts[0], "Yes. " * 3000, "no end"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = sentence_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == brute_passages(rows)
    assert sum(r["n_removed"] for r in got) > 150
    assert sentence_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_last_sentence_after_a_long_one(spark):
    """The last sentence goes too, before other text and at the end of a document."""
    long, short = " ".join(f"w{i}" for i in range(30)) + ".", " ".join(f"s{i}" for i in range(22)) + "."
    after = " ".join(f"n{i}" for i in range(12)) + "."
    rows = [(1, f"{long} {short} Yes. No.", "", ""), (2, f"{long} {short} {after}", "", ""), (3, f"{long} {short}", "", ""),
            (4, f"{long} {short} Yes. No.", "", ""), (5, f"{short} {after}", "", "")]
    got = sentence_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: after, 3: "", 4: "", 5: ""}
