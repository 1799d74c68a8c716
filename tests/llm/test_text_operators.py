"""Operators on texts against plain versions over small invented texts."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundscope.llm import decontaminate, language, lines, ngram_join, pieces, quality, scoring, secrets, substrings
from fundscope.llm.components import components
from fundscope.llm.context_tree import START, depths, estimated, log10
from fundscope.llm.signature_tree import SignatureTree, links
from fundscope.llm.text import words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_words_are_those_of_bytes_split(texts):
    found = words(pa.array(texts))
    data = found.data.tobytes()
    own = [data[a:b] for a, b in zip(found.start, found.end)]
    assert [own[a:b] for a, b in zip(found.first, found.first[1:])] == [(t or "").encode().split() for t in texts]
    same = {}
    assert all(same.setdefault(w, h) == h for w, h in zip(own, found.hash)) and len(set(same.values())) == len(same)


def test_secret_spans(spark):
    # Every credential here is made up for the test.
    text = 'é token = "abcdefgh1" then AKIA' + "B7" * 8 + " and " + "0123456789abcdef" * 2 + " password: short"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "token=secret:abcdefgh1")], "id int, text string")
    found = {r["id"]: r["spans"] for r in docs.select("id", secrets.joined(secrets.pattern_spans(F.coalesce("text", F.lit("")))).alias("spans")).collect()}
    spot = lambda part: f"{text.index(part)}:{text.index(part) + len(part)}"
    assert found == {1: f"assign:{spot('token = \"abcdefgh1')},access:{spot('AKIA' + 'B7' * 8)},hex:{spot('0123456789abcdef' * 2)}", 2: "", 3: ""}


def test_markov_models_tell_random_strings(spark):
    rng = random.Random(1)
    syllables = ["ta", "re", "mon", "li", "ver", "est", "in", "so"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(10))
    noise = lambda: "".join(rng.choice(secrets.STATES) for _ in range(30))
    samples = spark.createDataFrame([(word(), False) for _ in range(300)] + [(noise(), True) for _ in range(300)] + [(None, True), ("", False)], "value string, is_random boolean")
    model = secrets.train(samples)
    secret, name = noise(), word()
    docs = spark.createDataFrame([(f"see {name} and {secret} here",), (None,)], "text string")
    rows = secrets.find_secrets(docs, model).collect()
    assert [s["value"] for s in rows[0]["spans"]] == [secret] and rows[1]["spans"] == []


def test_patterns_equal_plain_search(spark):
    # Every credential here is made up for the test.
    rng = random.Random(4)
    parts = ["token=", "api_key : '", "PASSWD\"=", "secret", "AKIA", "AKIAAKIA", " ", "\n", "é\U0001f600", "=", ":", "x.y-z_", "0123456789abcdef", "ABCDEF123456", "deadbeef"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["token=abcdefgh " * 3000, None, ""]

    def plain(text):
        out = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text or "") if len(m[2]) >= 8]
        out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        return sorted(out)

    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = docs.select("id", secrets.pattern_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    assert {r["id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_names_and_paths_are_no_secrets(spark, sf):
    model = secrets.train(secrets.labelled_strings(spark.read.parquet(f"{sf}/documents.parquet")))
    ordinary = """/wp-content/uploads/2014/05/photo org/apache/spark/sql/functions getUserAccountSettingsById MAX_CONNECTION_RETRY_COUNT
        AbstractSingletonProxyFactoryBean the-quick-brown-fox-jumps-over 20240131-235959-backup-file abcdefghijklmnopqrstuvwxyz""".split() + ["=" * 24, "0" * 24]
    rng = random.Random(5)
    keys = ["".join(rng.choice(secrets.STATES[:62]) for _ in range(32)) for _ in range(400)]  # made up for the test
    docs = spark.createDataFrame([(x, x in ordinary) for x in ordinary + keys], "text string, is_ordinary boolean")
    found = [(r["is_ordinary"], bool(r["spans"])) for r in secrets.find_secrets(docs, model).collect()]
    assert (True, True) not in found and found.count((False, True)) >= 0.95 * len(keys)


def test_repeated_lines_equal_plain_search(spark, monkeypatch):
    rng = random.Random(6)
    pool = [f"{'Shared' if k % 2 else 'shared'} line number {k // 2} with é, long enough" for k in range(60)] + ["", "short", " \t"]
    docs = [(i, "\n".join(rng.choice(pool) + rng.choice(["", " ", "\r"]) for _ in range(rng.randint(0, 12)))) for i in range(150)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    holders = {}
    for i, text in docs:
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    stays = lambda i, line: len(key(line)) < 40 or len(holders[key(line)]) < 5 or i == max(holders[key(line)])
    merged, write = [], lines.KeyRuns._write
    monkeypatch.setattr(lines.KeyRuns, "_write", lambda runs, rows, level: (merged.append(level), write(runs, rows, level))[1])
    found = by_id(lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), batch_rows=20))
    assert {i: r["text"] for i, r in found.items()} == {i: "\n".join(x for x in text.split("\n") if stays(i, x)) for i, text in docs}
    assert 0 in merged[merged.index(1):]  # a batch came after a merged run


def test_repeated_lines(spark, odd_docs, no_docs):
    shared = "this line stands in many documents, more or less"
    rows = [(i, f"{shared.upper() if i % 2 else shared}  \nown {i}\n{shared}") for i in range(7)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(lines.drop_repeated_lines(docs))
    assert [(found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) for i in (0, 6, 90, 91)] == [("own 0", 3, 2), (rows[6][1], 3, 0), ("", 1, 0), ("", 1, 0)]
    assert lines.drop_repeated_lines(odd_docs, min_docs=2).count() == odd_docs.count()
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_key_runs_compact(spark, tmp_path):
    runs, seen = lines.KeyRuns(spark, str(tmp_path / "runs"), fan_out=2), set()
    for k in range(5):
        batch = spark.createDataFrame([(bytes([x]),) for x in range(k, k + 4)], "key binary")
        new = runs.unseen(batch).collect()
        assert {r["key"] for r in new} == {bytes([x]) for x in range(k, k + 4)} - seen
        seen |= {r["key"] for r in new}
        runs.add(spark.createDataFrame(new, "key binary"))
    assert sum(map(len, runs.levels)) == 2


def test_passages(spark, odd_docs, no_docs, texts):
    rng = random.Random(2)
    extra = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 90))) for _ in range(60)]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(list(enumerate(extra, 1000)), "doc_id long, text string"))
    found, seen = by_id(substrings.remove_repeats(docs, size=8)), set()
    for i, text in sorted((r["doc_id"], r["text"]) for r in docs.collect()):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for a in range(len(own) - 7):
            window = tuple(own[a : a + 8])
            if window in seen:
                gone[a : a + 8] = [True] * 8
            seen.add(window)
        assert found[i]["text"].encode() == b" ".join(itertools.compress(own, [not g for g in gone])) and found[i]["n_removed"] == sum(gone)
    assert substrings.remove_repeats(odd_docs).count() == odd_docs.count() and substrings.remove_repeats(no_docs).count() == 0


def shingle_set(text, size):
    own = (text or "").encode().lower().split()
    return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()


def groups(sets, percent):
    name = {i: i for i in sets}
    for i, j in itertools.combinations(sorted(sets), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and name[i] != name[j]:
            low, high = sorted((name[i], name[j]))
            name = {k: low if v == high else v for k, v in name.items()}
    return name


@pytest.mark.parametrize("tile", [500, 7])
def test_similar_groups(spark, odd_docs, no_docs, tile, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    rng = random.Random(3)
    rows, base = [], [f"w{k}" for k in range(60)]
    for i in range(80):
        own = list(base) if i % 4 else [f"v{rng.randint(0, 999)}" for _ in range(60)]
        for _ in range(rng.randint(0, 4)):
            own[rng.randint(0, 59)] = "changed"
        rows.append((1000 + i, " ".join(own)))
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {r["doc_id"]: shingle_set(r["text"], 3) for r in docs.collect()}
    found = by_id(ngram_join.similar_groups(docs, size=3, percent=80))
    assert {i: r["component_id"] for i, r in found.items()} == groups(sets, 80)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert ngram_join.similar_groups(odd_docs).count() == odd_docs.count() and ngram_join.similar_groups(no_docs).count() == 0


def test_signature_tree_misses_no_pair():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 62, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(1, 190), replace=False), rng.integers(0, 1 << 62, rng.integers(0, 9), dtype=np.uint64)])) for _ in range(150)]
    like = lambda a, b: 100 * len(c := np.intersect1d(a, b)) >= 70 * (len(a) + len(b) - len(c))
    true = {(i, j) for i, j in itertools.combinations(range(150), 2) if like(sets[i], sets[j])}
    assert true and true <= {tuple(sorted(p)) for p in zip(*(x.tolist() for x in SignatureTree(sets).pairs(70)))}
    assert all(tuple(sorted(p)) in true for p in links(sets, list(range(150)), 70))
    assert links([base, base], [5, 5], 70) == []


def test_components(spark):
    pairs = [(k, k + 1) for k in range(40, 0, -1)] + [(100, 102), (102, 101), (7, 7)]
    assert {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()} == {**{k: 1 for k in range(2, 42)}, 101: 100, 102: 100}


def test_contained_items(spark, odd_docs, no_docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    cut = item.replace("alpha", "other")
    docs = spark.createDataFrame([(1, "before that, " + item.title() + "! And after."), (2, cut + " end"), (3, " ".join(item.split()[:9])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short"), (5, item)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.contained(docs, items).orderBy("doc_id").collect()] == [(1, 5, 10, 10), (2, 5, 9, 10)]
    assert decontaminate.contained(odd_docs, items).count() == 0 == decontaminate.contained(no_docs, items).count()


def test_language(spark, odd_docs, no_docs):
    rng = random.Random(5)
    own = {"xx": ["the", "and", "of", "water", "house"], "yy": ["der", "und", "nicht", "wasser", "haus"]}
    text = lambda lang, n: " ".join(rng.choice(own[lang]) for _ in range(n))
    docs = spark.createDataFrame([(i, text(lang, 20), lang) for i, lang in enumerate(["xx", "yy"] * 20)], "doc_id long, text string, lang string")
    fitted = language.train(docs, MODEL)
    new = spark.createDataFrame([(1, "The house!", "xx"), (2, "Das Haus und Wasser", "yy"), (3, None, "und"), (4, "12 + 3", "und")], "doc_id long, text string, lang string")
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in language.identify(new, fitted, MODEL).collect())
    assert language.identify(odd_docs, fitted, MODEL).count() == odd_docs.count()
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.train(no_docs, MODEL), MODEL).collect()} == {"und"}


@pytest.mark.parametrize("word", ["▁water", "▁information"])
def test_word_probability_sums_all_segmentations(word):
    known = language.vocabulary(MODEL)
    chance = np.random.default_rng(6).random((len(known.pieces), 1))
    of = {p: chance[i, 0] for i, p in enumerate(known.pieces)}
    assert word in of
    total = 0.0
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        at = [0, *(k for k, cut in enumerate(cuts, 1) if cut), len(word)]
        total += math.prod(of.get(word[a:b], 0) for a, b in zip(at, at[1:]))
    assert math.isclose(language._sums([word], chance, known)[0, 0], math.log(total), rel_tol=1e-9)


def test_quality_sample(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, ("good clear words here " if i % 2 else "spam win cash now ") * 5) for i in range(200)], "doc_id long, text string")
    ratio = quality.train(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"))
    rows = quality.resample(docs, ratio, 0.5).collect()
    assert sum(r["is_chosen"] for r in rows) == 100 and sum(r["is_chosen"] for r in rows if r["doc_id"] % 2) > 95
    assert quality.resample(odd_docs, ratio, 1.0).where("is_chosen").count() == odd_docs.where("doc_id is not null").count()
    assert quality.resample(no_docs, ratio, 0.5).count() == 0


def test_largest_is_exact(spark):
    rng = random.Random(7)
    rows = [(float(rng.choice([1, 1, 1, 2, 3, 1e6])), i) for i in range(3000)]
    best = sorted(rows, key=lambda r: (-r[0], r[1]))
    frame = spark.createDataFrame(rows, "k double, id long")
    assert all(quality.largest(frame, "k", "id", n) == best[n - 1] for n in (1, 600, 2999))


def test_text_scores(spark, odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null")
    found = by_id(scoring.score(docs, F.col("doc_id") < 80))
    own = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), 0] for r in docs.collect()}
    count = Counter(w for i, x in own.items() if i < 80 for w in x)
    total = sum(count.values())
    for i, x in own.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(x), sum(count[w] > 0 for w in x), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in x), rel_tol=1e-9)
        assert r["score"] < 0
    assert scoring.score(no_docs, F.lit(True)).count() == 0


def plain_tree(texts, depth):
    """Log-probability of a text after the ends before it, from a dictionary of all contexts, with one factor for each bit seen."""
    def steps(text):
        for i in range(depth, len(text)):
            bits = f"{text[i]:08b}"
            yield from ((text[i - depth : i], bits[:j], int(bits[j])) for j in range(8))

    seen = {}
    for context, before, bit in (x for text in texts for x in steps(text)):
        for d in range(depth + 1):
            seen.setdefault((context[depth - d :], before), [0, 0])[bit] += 1
    below, share = Counter(), {}
    for node in sorted(seen, key=lambda x: -len(x[0])):
        zeros, ones = seen[node]
        own = sum(math.log(k + 0.5) for n in (zeros, ones) for k in range(n)) - sum(math.log(k + 1) for k in range(zeros + ones))
        other = below[node] if len(node[0]) < depth else own
        top = max(own, other)
        both = top + math.log((math.exp(own - top) + math.exp(other - top)) / 2)
        share[node] = math.exp(own - both) / 2
        below[node[0][1:], node[1]] += both if node[0] else 0

    def chance(context, before, bit):
        known = [(context[depth - d :], before) for d in range(depth + 1) if (context[depth - d :], before) in seen]
        one = 0.5
        for node in reversed(known):
            own = (seen[node][1] + 0.5) / (sum(seen[node]) + 1)
            one = own if node is known[-1] else share[node] * own + (1 - share[node]) * one
        return one if bit else 1 - one

    return lambda text: sum(math.log10(chance(*x)) for x in steps(text))


@pytest.mark.parametrize("depth", [1, 4, 7])
def test_every_context_counts(spark, odd_docs, depth, monkeypatch):
    """Scores are those of a tree with all contexts, also those seen once."""
    monkeypatch.setattr(scoring, "SHARD_BYTES", 1000)
    docs = odd_docs.where("doc_id is not null")
    read = {r["doc_id"]: b"\n" * depth + b"".join(w + b" " for w in (r["text"] or "").encode().lower().split()) + b"\n" for r in docs.collect()}
    score = plain_tree([x for i, x in read.items() if i < 80], depth)
    found = by_id(scoring.score(docs, F.col("doc_id") < 80, depth=depth))
    assert len(found) == len(read) and all(math.isclose(found[i]["score"], score(x), rel_tol=1e-5) for i, x in read.items())
    assert all(math.isclose(found[i]["bits_per_byte"], -score(x) / math.log10(2) / (len(x) - depth), rel_tol=1e-5) for i, x in read.items())


def test_long_contexts_count(spark):
    """A letter that only the sixth before it tells is expected."""
    text = lambda seed: " ".join(random.Random(seed).choice(["axxxxxb", "cxxxxxd"]) for _ in range(300))
    docs = spark.createDataFrame([(0, text(1)), (1, text(2)), (2, text(2).replace("b", "?").replace("d", "b").replace("?", "d"))], "doc_id long, text string")
    found = by_id(scoring.score(docs, F.col("doc_id") == 0))
    assert found[1]["score"] > -0.5 * found[1]["n_tokens"] and found[2]["score"] < 4 * found[1]["score"]


def test_context_tree_is_a_distribution():
    text = np.frombuffer(b"abracadabra " * 30, np.uint8).astype(np.uint64)
    learned, number = np.unique(text[2:] | text[1:-1] << np.uint64(8) | text[:-2] << np.uint64(16), return_counts=True)
    after = np.uint64(ord("a") << 16 | ord("b") << 8) + np.arange(256, dtype=np.uint64)
    gram = np.union1d(learned, after)
    seen = np.zeros(len(gram), np.int64)
    seen[np.searchsorted(gram, learned)] = number
    chance = 10 ** log10(gram, estimated(depths(gram, seen, None, 0, 2)[0], START))[np.searchsorted(gram, after)]
    assert math.isclose(chance.sum(), 1, rel_tol=1e-6) and chance[ord("r")] > 0.9


def test_piece_round_trip(spark, odd_docs, no_docs, texts):
    from sentencepiece import SentencePieceProcessor

    model, rng = SentencePieceProcessor(model_file=MODEL), random.Random(8)
    own, codec = [*(t or "" for t in texts)], pieces.codec(MODEL)
    own += ["".join(rng.choice("aetinosh .,-'é▁ 01ABß") for _ in range(rng.randint(1, 70))) for _ in range(2000)]
    assert [np.frombuffer(codec.encode(t), np.int32).tolist() for t in own] == model.encode(own)
    rows = pieces.decode(pieces.encode(odd_docs, MODEL), MODEL).collect()
    assert all(r["decoded"] == model.decode(model.encode(r["text"] or "")) for r in rows)
    assert pieces.decode(pieces.encode(no_docs, MODEL), MODEL).count() == 0
