"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm import (chat, exact_dedup, language_id, packing, piece_sampling, quality, queries, sharding, simhash,
                       suffix_dedup, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, id long, row string"  # two names that the operators use themselves
TOKENIZERS = os.environ.get("TOKENIZER_DIR")


def texts(seed=3, n=60):
    """Made-up texts with copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "délta", "日本", "it's", "x" * 70, "##"]
    passage = " ".join(rng.choices(words, k=30))
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    made += [passage, "Start " + passage, passage + "\n" + passage, made[0], made[0].upper(), made[1] + " more"]
    return made + [None, "", " \n\t ", "a", "é" * 60, "é" * 61, "ab" * 3000, "ab" * 3000 + "c"]


def table(spark, values):
    return spark.createDataFrame([(i, t, 7, "r") for i, t in enumerate(values)], COLUMNS).repartition(3)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_exact_copies(spark):
    values = texts()
    groups = {}
    for i, t in enumerate(values):
        groups.setdefault(lower(t), []).append(i)
    found = {r.doc_id: r for r in exact_dedup.find_copies(table(spark, values), hash_all=True).collect()}
    for i, t in enumerate(values):
        group = groups[lower(t)]
        assert found[i][1:] == (max(group), len(group), i == max(group), hashlib.sha256(lower(t).encode()).hexdigest())
    kept = exact_dedup.drop_copies(table(spark, values))
    assert kept.columns == ["doc_id", "text", "id", "row"] and kept.count() == len(groups)


def test_near_copies(spark):
    values = texts()
    found = {r.doc_id: r for r in simhash.near_copies(table(spark, values)).collect()}
    prints = []
    for t in values:
        words = WORD.findall(lower(t))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    component = list(range(len(values)))
    for _ in values:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(values))] == [
        (f"{p:016x}", c) for p, c in zip(prints, component)]


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)
    chain = [(i, (1 << i) - 1) for i in range(0, 40, 2)] + [(90, 0b1011 << 50)]
    links = simhash.close_pairs(spark.createDataFrame(chain, "id long, fingerprint long")).collect()
    reached = {0}
    for _ in chain:
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    assert reached == set(range(0, 40, 2)) | ({90} if (0b1011 << 50).bit_count() <= 3 else set())


@pytest.mark.parametrize("run_bytes", [1 << 20, 4000])
def test_repeated_passages(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", run_bytes)
    values = texts()
    found = {r.id: r for r in suffix_dedup.find_repeats(table(spark, values), with_text=True).collect()}
    raw, seen = [(t or "").encode() for t in values], {}
    for i, text in enumerate(raw):
        for s in range(len(text) - 49):
            seen.setdefault(text[s:s + 50], i)
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for s in range(len(text) - 49):
            if seen[text[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        left = bytes(c for c, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", gone))
        assert found[i][1:5] == (len(text), sum(gone), spans, hashlib.sha256(left).hexdigest())
        assert len(found[i].kept_text.encode()) >= len(left) and found[i].row.row == "r"


def test_quality_counts(spark):
    values = texts() + ["one two three four five six " * 2, "a b c d\na b c d\n\n\n", "a " * 40, "q w e r t b c d e f q w e r t"]
    trusted = spark.createDataFrame([(0,), (1,), (1,)], "doc_id long")
    found = {r.row.doc_id: r for r in quality.judge(table(spark, values), trusted).collect()}
    for i, t in enumerate(values):
        t = t or ""
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        assert found[i][1:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t),
                                 len(lines) - len(set(lines)), len(repeated),
                                 len(words) < 10 or 100 * len(repeated) > 20 * len(words)), t


def test_quality_scores(spark):
    values = texts() + ["plain words of a trusted page " + str(i) for i in range(20)]
    trusted = set(range(0, len(values), 2))
    ids = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    docs = table(spark, values)
    buckets = quality.bucket_count(docs, "text")
    assert buckets == 1 + 16 * int(sum(len((t or "").encode()) for t in values) ** 0.5)

    def signed(x):
        return (x + 2**63) % 2**64 - 2**63

    def grams(t):
        h = [signed(xxhash.xxh64_intdigest(w, 42)) for w in WORD.findall(t or "")]
        return [x % buckets for x in h + [a ^ signed(b << 1) for a, b in zip(h, h[1:])]]

    left_out = {r.doc_id for r in docs.where(quality.left_out("doc_id")).collect()}
    every = Counter(range(buckets)) + Counter(g for t in values for g in grams(t))
    good = Counter(range(buckets)) + Counter(g for i in trusted - left_out for g in grams(values[i]))
    shift = np.log(sum(every.values()) / sum(good.values()))
    rows = {r.row.doc_id: r for r in quality.judge(docs, ids).collect()}
    unseen = [round(rows[i].score, 3) for i in trusted & left_out if not rows[i].base_failed]
    least = np.percentile(unseen, 1)
    for i, t in enumerate(values):
        each = [np.log(good[g] / every[g]) + shift for g in grams(t)]
        assert rows[i].score == pytest.approx(np.mean(each) if each else 0, abs=0.0011)
        assert rows[i].kept == (not rows[i].base_failed and rows[i].score >= least)


def test_quality_without_trusted_text(spark):
    values = texts()
    none = quality.judge(table(spark, values), spark.createDataFrame([], "doc_id long")).collect()
    assert all(r.score == 0 and r.kept == (not r.base_failed) for r in none) and len(none) == len(values)


def test_quality_tells_symbols_from_text(spark):
    good = ["the cat sat on the mat and looked at the other cat " * (1 + i % 2) for i in range(20)]
    bad = ["c@t$$ s#t%% m&t## l||k c@t$$ <<a>> m&t## b##d n$$e z%%e " + str(i) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
    score = {r.row.doc_id: r.score for r in quality.judge(table(spark, good + bad), trusted).collect()}
    assert min(score[i] for i in range(20)) > max(score[i] for i in range(20, 40))


def test_quality_drops_labelled_junk_and_keeps_good_text(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    good = labels.where("quality = 1 and toxic = 0")
    trusted = good.where("doc_id % 4 != 0").select("doc_id")
    verdicts = quality.judge(docs, trusted).where("not base_failed").select("row.doc_id", "kept").join(labels, "doc_id")
    junk = [r.kept for r in verdicts.where("quality = 0 and toxic = 0").collect()]
    unseen = [r.kept for r in verdicts.where("quality = 1 and toxic = 0 and doc_id % 4 = 0").collect()]
    assert len(junk) > 20 and np.mean(junk) < 0.1
    assert len(unseen) > 40 and np.mean(unseen) > 0.9


def test_shards_are_even_and_complete(spark):
    rows = spark.createDataFrame([(i % 90 if i % 5 else None, "same") for i in range(203)], "key long, shard string")
    found = sharding.shuffle_into_shards(rows.withColumnRenamed("shard", "other"), "key", shards=4, seed=5).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [50, 51, 51, 51]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.key for r in found) == Counter(r.key for r in rows.collect())


def test_hypergeometric_draws():
    rng = random.Random(1)
    draws = [sharding.draw_hypergeometric(rng, 30, 50, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 7.5) < 0.05 and abs(np.var(draws) - 20 * 30 / 80 * 50 / 80 * 60 / 79) < 0.15
    matrix = sharding.communication_matrix([5, 0, 9], [7, 7], seed=2)
    assert [sum(r) for r in matrix] == [5, 0, 9] and [sum(c) for c in zip(*matrix)] == [7, 7]


def test_best_fit_decreasing():
    rng = random.Random(4)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    room, bins = [], 0
    for length in sorted(lengths, reverse=True):  # one piece at a time
        fits = [r for r in room if r >= length]
        if fits:
            room[room.index(min(fits))] -= length
        else:
            room.append(50 - length)
    steps = packing.best_fit_decreasing(dict(Counter(lengths)), 50)
    for _, _, pieces, first, per, _ in steps:
        bins = max(bins, first + -(-pieces // per))
    assert bins == len(room)


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_packed_tokens(spark):
    from tokenizers import Tokenizer

    path, values = os.path.join(TOKENIZERS, "word_bpe_49k.json"), texts() + ["a\x01b \x01 <|endoftext|> Ünï ΑΣ 12"]
    whole = Tokenizer.from_file(path)
    pieces = packing.tokenized_pieces(table(spark, values), path, capacity=64).checkpoint()
    rows = packing.pack(pieces, capacity=64).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert ids == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(values)}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_training_sequences_hold_the_tokens(spark):
    values = texts() + ["alpha gamma " * 3000]
    rows = corpus_pipeline.packed_sequences(spark, table(spark, values), "").collect()
    tokenizer, ids = packing.WordTokenizer(os.path.join(TOKENIZERS, "word_bpe_49k.json")), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= packing.CAPACITY
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    assert ids == {i: tokenizer.ids((t or "").encode()) + bytes(4) for i, t in enumerate(values)}


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_special_tokens_count_only_as_written():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    for text in ["<|ENDOFTEXT|>", "a <|endoftext|> B<|EndOfText|>c <|startoftext|>", "<|endoftext|> <|ENDOFTEXT|>", "É <|Endoftext|>"] * 2:
        assert np.frombuffer(words.ids(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_documents_that_share_an_id_keep_their_own_places(spark):
    docs = spark.createDataFrame([(1, "alpha " * 3000), (1, "alpha " * 3000), (1, "beta"), (2, "gamma delta")], "doc_id long, text string")
    rows = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert sorted(r.length for r in rows) == [2, 3, 953, 953, 2048, 2048]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) == 2048 and len(ends) == 3


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_chat_windows_keep_their_budget_in_real_tokens(spark):
    """The turns are made up."""
    from tokenizers import Tokenizer

    vocabulary, rng = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json")), random.Random(8)
    words = "the onelsty thereof answer, zephyrs? of 12 quixotic-ish plans. été être".split()
    turns = [(1, t, "assistant" if t % 2 else "user", " ".join(rng.choices(words, k=rng.randint(5, 120)))) for t in range(80)]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=512)
    sizes = [sum(len(vocabulary.encode(s.text, add_special_tokens=False).ids) for s in w.segments[1::3]) for w in windows.collect()]
    assert len(sizes) > 5 and max(sizes) <= 512


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_sampled_pieces_are_lossless_and_repeatable(spark):
    path, values = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), texts() + ["▁a ▁", " two  spaces ", "͸\x00"]
    first = {r.doc_id: r for r in piece_sampling.sample_pieces(table(spark, values), path).collect()}
    again = {r.doc_id: r for r in piece_sampling.sample_pieces(table(spark, values).repartition(1), path).collect()}
    assert first == again
    assert len(first) == len(values) and all(r.lossless for r in first.values())


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_sampled_pieces_follow_their_probabilities():
    from sentencepiece import SentencePieceProcessor

    path, word, n = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "▁there", 20_000
    model = SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): (i, 1 / (2 - model.get_score(i))) for i in range(259, model.get_piece_size())}

    def ways(rest):
        return [((), 1.0)] if not rest else [((scores[rest[:k]][0], *ids), scores[rest[:k]][1] * p)
                                             for k in range(1, len(rest) + 1) if rest[:k] in scores
                                             for ids, p in ways(rest[k:])]

    expected = dict(ways(word))
    sampler = piece_sampling.PieceSampler(path, 1.0)
    drawn = Counter(tuple(ids.tolist()) for ids in sampler.encode([b"there"] * n, [xxhash.xxh64_intdigest(str(i)) for i in range(n)]))
    total = sum(expected.values())
    assert set(drawn) <= set(expected)
    assert all(abs(drawn[ids] / n - p / total) < 0.02 for ids, p in expected.items())


def test_url_rules_and_aliases(spark):
    pages = [(1, "https://A.example.org/en/12?x", None), (2, "http://shop.test/a", None), (3, "no address", None), (4, None, None),
             (5, "http://alias.test/b", '<link rel="canonical" href="http://bad.test/x">'),
             (6, "http://other.test/c", '<meta http-equiv="refresh" content="0; url=http://alias.test/b">'),
             (7, "http://saved.test/d", '<link href="http://good.test/y" rel=canonical><link rel=canonical href="http://bad.test/x2">')]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), ("bad.test", "/", "block"),
                                   ("good.test", "/", "allow")], "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, url_filter.alias_links(pages)).collect()}
    assert found[1] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert found[2][2:] == (None, "allow") and found[3] == found[4] == ("", "", None, "allow")
    assert [found[i][3] for i in (5, 6, 7)] == ["block", "block", "allow"]


def test_relative_aliases(spark):
    """The pages are made up."""
    page = "https://Shop.test/a/b/c?q=/x/"
    wanted = {"/en/1": "https://Shop.test/en/1", "../x": "https://Shop.test/a/x", "//host.test/x": "https://host.test/x",
              "d/./e?f=../g": "https://Shop.test/a/b/d/e?f=../g", "../../../..": "https://Shop.test/", "?p=2": "https://Shop.test/a/b/c?p=2",
              "/login?next=http://bad.test/": "https://Shop.test/login?next=http://bad.test/", "HTTP://o.test": "HTTP://o.test",
              "mailto:a@b.test": None, "javascript:go('http://bad.test/')": None}
    rows = [(i, page, f'<link rel="canonical" href="{t}">') for i, t in enumerate(wanted)]
    rows += [(90, "http://bare.test", "<meta http-equiv=refresh content='0; url=x'>"), (91, "none", '<link rel=canonical href="/x">'),
             (92, page, '<base href="/top/"><link rel=canonical href="y">'), (93, page, '<meta http-equiv=refresh content="5">')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    links = [r.target for r in url_filter.alias_links(pages).orderBy("target").collect()]
    assert links == sorted([t for t in wanted.values() if t] + ["http://bare.test/x", "https://Shop.test/top/y"])
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("shop.test", "/en/1", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://shop.test/a", '<link rel=canonical href="/en/1">'),
                                   (2, "http://clean.test/", '<link rel=canonical href="/login?next=http://bad.test/">')], pages.schema)
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, url_filter.alias_links(pages)).collect()}
    assert found == {1: "block", 2: "allow"}


def test_chat_windows_read_back(spark):
    """The turns are made up; some hold control marks of chat templates."""
    rng = random.Random(2)
    marks = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "[\\\\INST]", "", None]
    turns = [(c, t, "system" if t == 0 and c % 2 else "assistant" if t % 2 else "user",
              rng.choice(marks) if rng.random() < 0.3 else "wörd " * rng.randint(1, 90)) for c in range(5) for t in range(20)]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=256)
    assert windows.count() > 15
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for c in range(5):
        own = [(r, x or "") for i, _, r, x in turns if i == c]
        said = "".join(f"{r}\n{x}\n" for r, x in own)
        trained = "".join(x for r, x in own if r == "assistant")
        assert found[c][1:5] == (20, hashlib.sha256(said.encode()).hexdigest(), len(trained),
                                 hashlib.sha256(trained.encode()).hexdigest())


def test_long_system_turns_are_repeated_where_they_fit(spark):
    """The turns are made up."""
    rng = random.Random(5)
    sizes = {0: 40, 1: 400, 2: 900, 3: 980, 4: 1100}  # characters of the system turn; the budget is 1000 of them
    turns = [(c, 0, "system", "s" * n) for c, n in sizes.items()]
    turns += [(c, t, "assistant" if t % 2 == 0 else "user", "x" * rng.choice([5, 30, 90, 300, 700])) for c in range(6) for t in range(1, 60)]
    turns += [(6, 0, "user", "x" * 1500), (6, 1, "assistant", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(rows, budget=1000, tokens=F.length).collect()
    for w in windows:
        texts_, own = [s for s in w.segments[1::3]], [s for s in w.segments[1::3] if not s.repeated]
        new = sum(len(s.text) for s in own)
        assert w.n_tokens == sum(len(s.text) for s in texts_)
        assert w.n_tokens <= 1000 or len(texts_) == len(own) == 1
        system = sizes.get(w.conv_id)
        if system and (w.window == 0 or new + system <= 1000):
            assert texts_[0].text == "s" * system
    assert sum(not s.repeated for w in windows for s in w.segments[1::3]) == len(turns)


def test_language_id(spark):
    rng = random.Random(6)
    words = {"en": "the of and that with this from have".split(), "fr": "le les une dans être avec pour été".split()}
    rows = [(i, " ".join(rng.choices(words[x], k=40)), x) for i in range(300) for x in [rng.choice(["en", "fr"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.fit(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], docs.schema)
    found = {r.doc_id: r for r in language_id.identify(docs.where("doc_id >= 200").union(odd), net).collect()}
    assert np.mean([found[i].lang_pred == x for i, _, x in rows[200:]]) > 0.95
    assert found[900][1:] == found[901][1:] == ("und", 0.0)


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    ids = none.select("doc_id")
    assert exact_dedup.find_copies(none).count() == 0
    assert simhash.near_copies(none).count() == 0
    assert suffix_dedup.drop_repeats(none).count() == 0
    assert quality.drop_poor(none, ids).count() == 0
    assert sharding.shuffle_into_shards(none, "doc_id").count() == 0
    assert packing.pack(spark.createDataFrame([], "length long, doc_id long")).count() == 0
    assert language_id.fit(none.selectExpr("text", "text lang")) is None
    assert chat.read_back(chat.format_windows(none.selectExpr("id conv_id", "id turn", "text role", "text"))).count() == 0


def test_documents_arrive_whole_in_their_shards(spark, tmp_path):
    """Made-up documents: texts without content, repeated rows and repeated ids."""
    rows = [(i // 2, ["", None, "same", f"née {i}" * (i % 9)][i % 4]) for i in range(150)] + [(7, "twice")] * 40
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.shuffled_shards(spark, str(tmp_path)).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(want)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {11, 12}


def test_texts_are_not_moved_to_find_trusted_ones(spark, monkeypatch):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"))
    trusted = spark.createDataFrame([(3,), (5,), (5,), (None,), (77,)], "doc_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than Spark broadcasts by itself
    try:
        for most, moved in ((5, False), (4, True)):
            monkeypatch.setattr(quality, "BROADCAST_IDS", most)
            found = docs.join(quality.trusted_ids(trusted, "doc_id"), "doc_id", "left_semi")
            assert ("SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()) == moved
            assert sorted(r.doc_id for r in found.collect()) == [3, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
