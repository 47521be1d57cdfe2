"""Line removal, phrases and hard negatives against brute-force versions on small made-up rows."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import collocations, hard_negatives, line_dedup

WHITE = " \t\n\x0b\f\r"


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def line_texts():
    """Made-up texts that share lines, with odd rows."""
    rng = random.Random(5)
    lines = ["a common line", "A Common LINE", "  a common line\t", "short", "", "ünïcode lines", "ÜNÏCODE lines", "tenletters",
             "nineletre", "a line that ends in ", "a line that ends in  ", " \x0b "] + [f"line number {i}" for i in range(25)]
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(50)]
    return made + [None, "", "\n\n", "a common line\n" * 3000, made[0], "only here, twice\nonly here, twice", "a common line"]


def without_repeats(rows, least=10):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            key = lower(line.strip(WHITE))
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(WHITE)) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < least or first[key] == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines(spark, batches):
    rows = list(enumerate(line_texts()))
    rows += [(3, "a common line\nline number 3"), (3, rows[3][1])]  # two more rows of one id
    table = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, hash int, n string")
    found = line_dedup.find_repeated_lines(table.repartition(5), batches=batches)
    got = sorted((r.row.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect())
    assert got == without_repeats(rows)
    assert {(r.row.hash, r.row.n) for r in found.collect()} == {(7, "x")}


def test_lines_of_rows_without_id_and_of_no_rows(spark):
    table = spark.createDataFrame([(None, "one shared line"), (5, "one shared line"), (None, "another line\nno")],
                                  "doc_id long, text string")
    left = line_dedup.drop_repeated_lines(table)
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(str, left.collect())) == sorted(["Row(doc_id=None, text='')", "Row(doc_id=5, text='one shared line')",
                                                       "Row(doc_id=None, text='another line\\nno')"])
    assert line_dedup.drop_repeated_lines(table.limit(0)).collect() == []


def phrase_rows():
    """Made-up texts in two languages, with set phrases and odd rows."""
    rng = random.Random(2)
    words = ["red", "Green", "blue", "of", "the", "naïve", "日本", "New York City", "at the end of", "x" * 40, "to be"]
    rows = []
    for i in range(220):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r", " - "]) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "fr", None]), text))
    return rows + [("en", None), ("en", ""), (None, "...\n;"), ("fr", "to be " * 5000), ("en", "to be " * 40), ("de", "too few")]


def best_phrases(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    key = (lang, *words[i:i + k])
                    counts[key] = counts.get(key, 0) + 1
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    absorbed = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and 100 * a >= 80 * counts[(p[0], *p[i:j])]}
    scored = []
    for p, a in frequent.items():
        cuts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, k = min((2000000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        if p not in absorbed:
            scored.append((p[0], -score, -a, " ".join(p[1:]), *cuts[k]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored, key=lambda s: (s[0], s[1], s[2], s[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase, -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases(spark, monkeypatch, top):
    rows = phrase_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = collocations.collocations(table, min_count=12, top=top)
    expected = best_phrases(rows, 12, top)
    assert len(expected) > 10
    assert sorted(map(tuple, found.collect())) == expected


def test_phrases_of_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_stored_runs_keep_their_windows():
    """Small stretches and rows give the same windows as the whole."""
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 6, 9000), 0)
    at, groups = collocations._windows(words, 2)
    keep = groups[0] != groups[1]
    runs = collocations._runs(words, at[keep], 2)
    batch = collocations._rows(runs)
    assert batch.num_rows > 3 and batch.column(0).flatten().to_numpy().tolist() == runs.tolist()
    assert Counter(zip(*collocations._windows(runs, 2)[1])) == Counter(zip(*(g[keep] for g in groups)))
    both = np.flatnonzero(np.isin(at[keep] + 1, at[keep]))
    assert len(collocations._windows(runs, 3)[0]) == len(both)


def mined(rows, anchors, positives=5, negatives=5):
    out = []
    order = lambda scored: sorted(scored, key=lambda s: (-s[0], s[1]))
    for a, (label, vector) in rows.items():
        if a in anchors:
            score = {i: int(np.dot(vector, v)) for i, (_, v) in rows.items() if i != a}
            for p, i in order((score[i], i) for i in score if rows[i][0] == label)[:positives]:
                near = order((n, j) for j, n in score.items() if rows[j][0] != label and 80 * p <= 100 * n <= 100 * p)
                out += [(a, i, r, j, p, n) for r, (n, j) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("groups", [1, 3])
def test_hard_negatives(spark, monkeypatch, groups):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 60, (5, 6))
    rows = {i: (int(rng.integers(0, 4)), np.floor(centres[i % 5] + rng.normal(0, 25, 6)).astype(int).tolist())
            for i in range(700)}
    rows |= {i: (i % 4, rows[1][1]) for i in range(700, 900)}  # copies: ties everywhere
    rows |= {900: (0, [0] * 6), 901: (9, [5] * 6)}
    odd = [(None, 1, [1] * 6), (950, None, [1] * 6), (951, 1, None), (952, 1, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame([(i, label, v, "x") for i, (label, v) in rows.items()] + [(*o, "x") for o in odd]
                                  + [(1, *rows[1], "repeated")], "id long, label int, vector array<long>, score string")
    if groups > 1:
        monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 40)
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 9 == 0, block_rows=300)
    expected = mined(rows, {i for i in rows if i % 9 == 0})
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_no_rows(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(table, F.col("id") % 2 == 0).collect() == []


def test_tree_holds_every_row_in_its_boxes():
    rows = np.random.default_rng(0).integers(-50, 50, (1000, 5))
    tree = hard_negatives.PackedTree(rows, leaf_rows=16)
    assert sorted(tree.order.tolist()) == list(range(1000))
    query = np.array([[3, -2, 0, 7, -1]])
    scores = (rows[tree.order] @ query[0])
    low, high = tree.bounds(query)[0]
    for box in range(len(tree.levels[0][0])):
        part = scores[box * 16:(box + 1) * 16]
        assert low[0, box] <= part.min() and part.max() <= high[0, box]
