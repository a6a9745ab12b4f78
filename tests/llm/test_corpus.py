"""Corpus operators against brute force on small rows.  All texts, addresses and numbers are made up for the tests."""

import collections
import functools
import math
import os
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from storeline.llm import context_tree, embeddings, language_model, mixing, pieces, preferences, private_data, quality, repeats, simhash, url_rules
from storeline.llm.fm_index import repeated_windows
from storeline.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, ids string, bad string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    vocabulary = ["the", "of", "tide", "Lamp", "été", "漢字", "x#y", "river", "stone", "and", "blue", "seven"] + [f"w{i}" for i in range(60)]
    made = [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(1, 160, 60)]
    passage = " ".join(f"p{i}" for i in range(40))
    made += [made[0], made[1], made[1], f"a b {passage} c", f"{passage} d", "same line\nsame line\nother", "", None, " \t\n", "one", "two words",
             "😀 \x00 é z", "x" * 5000, " ".join(["again"] * 90), made[5] + " end"]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(docs, texts):
    def expected(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = simhash.near_duplicates(docs).collect()
    assert {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_cover_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 20)]
    near = {x ^ int(np.bitwise_xor.reduce([np.int64(1) << np.int64(b) for b in rng.choice(63, k, replace=False)])) for x in base for k in (1, 2, 3) for _ in range(5)}
    values = sorted({*base, *near})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 2, 3):
        found = {tuple(r) for r in simhash.fingerprint_links(frame, most).collect()}
        assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= most}


def test_links_are_not_broadcast(spark):
    path = work_dir(spark, "fingerprints")
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    links = simhash.fingerprint_links(spark.read.parquet(path))
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in repeats.remove_repeats(docs).collect():
        w = words[r.id]
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_full_anchors_are_counted_window_by_window(docs, monkeypatch):
    whole = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", 1)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == whole


def test_index_finds_repeated_windows():
    rng = np.random.default_rng(0)
    for _ in range(60):
        width = int(rng.integers(2, 7))
        rows = [list(rng.integers(1, 5, int(rng.integers(width, 15)))) for _ in range(5)]
        words, lengths = np.array([x for r in rows for x in (*r, 0)]), np.array(list(map(len, rows)))
        starts = np.r_[0, np.cumsum(lengths + 1)[:-1]]
        seen = collections.Counter(tuple(r[i:i + width]) for r in rows for i in range(len(r) - width + 1))
        covered = {s + i + j for s, r in zip(starts, rows) for i in range(len(r) - width + 1) if seen[tuple(r[i:i + width])] > 1 for j in range(width)}
        assert set(np.flatnonzero(repeated_windows(words, starts, lengths, width))) == covered


def test_quality_measures_and_verdicts(docs, texts):
    rows = {r.doc_id: r.m for r in docs.select("doc_id", quality.measures(F.col("text")).alias("m")).collect()}
    for i, text in texts:
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert all(rows[r.doc_id].n_words >= 50 for r in kept.collect())


def test_small_languages_keep_their_long_words(spark):
    rng = np.random.default_rng(8)
    text = lambda size: " ".join("".join(rng.choice(list("abcdefgh"), size)) for _ in range(60))
    rows = [(i, text(4), "en", "web", "", "") for i in range(250)] + [(i, text(14), "fi", "web", "", "") for i in range(250, 270)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.where("lang = 'fi'").count() == 20


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(n)), "en", f"s{i % 3}" if i % 4 else None, "", "") for i, n in enumerate(rng.integers(0, 90, 800))]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_to_weights(docs).toPandas()
    assert len(mix) == 800 and mix["copies"].between(0, 3).all()
    assert math.isclose(mix.groupby("source", dropna=False)["target"].first().sum(), mix["size"].sum())
    for _, part in mix.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) < 90
    again = mixing.mix_to_weights(docs).toPandas()
    assert mix.sort_values("id")["copies"].tolist() == again.sort_values("id")["copies"].tolist()
    assert mixing.take_mix(docs).count() == mix["copies"].sum()


def test_large_sources_are_settled_in_rounds(monkeypatch, docs):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 5)
    mix = mixing.mix_to_weights(docs).toPandas()
    assert len(mix) == docs.count() and mix["id"].is_unique


def test_personal_data(spark):
    texts = ["write to Ann.Lee+x@mail.example.com, or a@b", "at 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
             "call +1 (212) 555-0100 now", None, "", "1" * 20000, "a." * 20000 + "@", "é😀 é b@c.de_f@g.hi"]
    docs = spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.id: [(m.kind, texts[r.id][m.start:m.end]) for m in r.strict] for r in private_data.find_personal_data(docs).collect()}
    assert found == {0: [("email", "Ann.Lee+x@mail.example.com")], 1: [("ip", "10.0.0.255")], 2: [("card", "4111 1111 1111 1111")],
                     3: [("phone", "+1 (212) 555-0100")], 4: [], 5: [], 6: [], 7: [], 8: [("email", "b@c.de"), ("email", "_f@g.hi")]}
    masked = {r.doc_id: r.text for r in private_data.mask_personal_data(docs).collect()}
    assert masked[0] == "write to <EMAIL>, or a@b" and masked[8] == "é😀 é <EMAIL><EMAIL>" and masked[4] is None and masked[6] == texts[6]


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://m.example.com/en/", "http://example.com/de/", "http://a.net/fr/x", "http://notexample.com", "no scheme", None,
            *["http://win-big.site.org/p/1"] * 40, *["http://calm.site.org/p/2"] * 40]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, token string")
    labelled = pages.select("url", F.col("url").contains("win-big").alias("bad"))
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labelled).collect()}
    assert [rows[i] for i in range(8)] == [
        ("www.example.com", "www.example.com/en/", "allow"), ("m.example.com", "example.com/en/", "block"), ("example.com", "com/", "allow"),
        ("a.net", "net/fr/", "block"), ("notexample.com", None, "allow"), ("", None, "allow"), ("", None, "allow"), ("win-big.site.org", None, "block")]
    assert rows[len(urls) - 1][2] == "allow"


def test_evidence_against_a_site_is_a_number_of_urls(spark):
    bad_site, once, calm = "http://win.site.org/a", "http://once.other.org/b", "http://calm.third.org/c"
    pages = spark.createDataFrame([(bad_site,), (once,), (calm,)], "url string")
    for others in (50, 20_000):
        url = F.when(F.col("id") < 10, bad_site).when(F.col("id") == 10, once).otherwise(calm)
        labelled = spark.range(others + 11).select(url.alias("url"), (F.col("id") <= 10).alias("bad"))
        assert {r.url: r.verdict for r in url_rules.judge_urls(pages, labelled).collect()} == {bad_site: "block", once: "allow", calm: "allow"}


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    rows = [v.tolist() for v in np.r_[base, base[:40] + 0.05 * rng.normal(size=(40, 16)), base[:3]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r.id: r for r in embeddings.near_duplicate_vectors(frame).collect()}
    assert len(found) == len(rows + odd)
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.9 * true.sum()
    assert all(found[i].n_links <= true[i] for i in range(len(rows)))
    assert [found[len(rows) + i].n_links for i in range(5)] == [0] * 5


def test_language_model(docs, texts):
    rows = {r.id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), None] for i, t in texts}
    counts = collections.Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(t), total) and math.isclose(rows[i].base_score, base, rel_tol=1e-6)
    held = [r.bits_per_byte for r in rows.values() if r.held_out and r.n_tokens > 50]
    assert np.mean(held) < 5


def whole_tree_scores(training, texts):
    """Log10 probability of each text by a context tree written as recursion over its nodes."""
    depth, edge = context_tree.DEPTH, context_tree.EDGE
    steps = lambda text: [(tuple(raw[i - depth:i]), raw[i]) for raw in [[edge] * depth + list(text) + [edge]] for i in range(depth, len(raw))]
    seen = collections.Counter(step for text in training for step in steps(text))
    sizes, bits = collections.Counter(), collections.Counter()
    for (context, byte), n in seen.items():
        for d in range(depth + 1):
            own = context[depth - d:]
            sizes[own] += n
            for k in range(8):
                bits[own, byte >> 8 - k, k, byte >> 7 - k & 1] += n
    below = collections.defaultdict(set)
    for own in sizes:
        if own and sizes[own] >= context_tree.LEAST:
            below[own[1:]].add(own)
    estimate = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)
    counts = lambda own, place: (bits[(own, *place, 0)], bits[(own, *place, 1)])

    @functools.cache
    def node(own, place):
        """Log probability of what this node coded, its own share, and the chance of a 1 where no child has a node."""
        zeros, ones = counts(own, place)
        children = [c for c in below[own] if sum(counts(c, place))]
        left = [zeros - sum(counts(c, place)[0] for c in children), ones - sum(counts(c, place)[1] for c in children)]
        alone, split = estimate(zeros, ones), estimate(*left) + sum(node(c, place)[0] for c in children)
        both = np.logaddexp(alone, split)
        return both - math.log(2), math.exp(alone - both), (left[1] + .5) / (sum(left) + 1)

    def chance(context, place, d=0):
        own = context[depth - d:]
        zeros, ones = counts(own, place)
        _, share, rest = node(own, place)
        further = chance(context, place, d + 1) if d < depth and context[depth - d - 1:] in below[own] else rest
        return share * (ones + .5) / (zeros + ones + 1) + (1 - share) * further

    def score(text):
        total = 0.0
        for context, byte in steps(text):
            for k in range(8):
                one = chance(context, (byte >> 8 - k, k))
                total += math.log10(one if byte >> 7 - k & 1 else 1 - one)
        return total

    return [score(text) for text in texts]


def test_context_tree_scores_equal_a_plain_recursion(spark):
    made = ["abab", "abba ab", "", "b", "abab", "été ab", "aaaaaaaaaaaa", "ab ba ab ba"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = {r.id: r.score for r in language_model.score_texts(docs, F.col("doc_id") >= len(made)).collect()}
    raw = [t.encode() for t in made]
    assert np.allclose([rows[i] for i in range(len(made))], whole_tree_scores(raw, raw), rtol=1e-5)


def test_rare_words_are_learned_from_a_large_corpus(spark):
    rng = np.random.default_rng(4)
    filler = rng.choice(np.frombuffer(b"abc ", "u1"), (5, 100_000))
    made = [(i, f"{row.tobytes().decode()} qzxvk") for i, row in enumerate(filler)] + [(5, "qzxvk")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    rows = {r.id: r for r in language_model.score_texts(docs, F.col("doc_id") == 5).collect()}
    assert rows[5].bits_per_byte < 6


def test_context_tree_in_groups_equals_the_whole():
    rng = np.random.default_rng(6)
    codes, n = np.unique(np.concatenate([w for _ in range(50) for w in context_tree.text_windows(rng.choice(np.frombuffer(b"abc", "u1"), 90).tobytes())]), return_counts=True)
    whole, _ = context_tree.mix(codes, n, range(6))
    deep, under = context_tree.mix(codes, n, range(3, 6))
    short, at = np.unique(codes & 0xFFFFFF, return_inverse=True)
    top, _ = context_tree.mix(short, np.bincount(at, n), range(3), under)
    parts = context_tree.log_chances(codes, top[at], deep[:, :, 0] + deep[:, :, 1] * deep[:, :, 2])
    assert np.allclose(parts, context_tree.log_chances(codes, whole, np.full((len(codes), 8), np.nan)))


def test_pieces(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(docs, path, decoded=True).collect():
        text = dict(texts)[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.starts, r.ends)) == text.encode()


def test_words_shared_by_texts_are_encoded_once():
    given = []

    class Noted(sentencepiece.SentencePieceProcessor):
        def encode(self, words, **how):
            given.extend(words)
            return super().encode(words, **how)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    library, encoder.library = encoder.library, Noted(model_file=path)
    texts = ["new words in  new texts", "", "new texts ", " ", "words▁in▁ texts", "é\n漢 new"]
    assert [ids.tolist() for ids, _, _ in encoder.encode(texts)] == [library.encode(t) for t in texts]
    assert len(given) == len(set(given)) and {"new", "words", "in", "texts"} < set(given)


def test_pieces_of_texts_encoded_in_several_parts(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = pieces.encode_pieces(docs.coalesce(1), path, decoded=True).collect()
    monkeypatch.setattr(pieces, "BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(pieces, "ROWS_AT_ONCE", 3)
    assert pieces.encode_pieces(docs.coalesce(1), path, decoded=True).collect() == whole


def test_pipeline_returns_the_bytes_of_each_token(spark):
    row = corpus_pipeline.encode(spark, spark.createDataFrame([(1, "two été", "fr", "web", "", "")], SCHEMA), "").first()
    assert b"".join("two été".encode()[a:b] for a, b in zip(row.starts, row.ends)) == "two été".encode()
    assert len(row.starts) == len(row.ends) == row.n_tokens


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalisation_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    own = pieces.Normalizer(library.serialized_model_proto())
    for text in ["", "  a  b ", "Ａ①  ﬁ Å é ½ x", "ｶﾞ  　 z ", "漢字 😀", "plain"]:
        assert own(text)[0] == library.normalize(text)


def test_preferences(spark):
    rows = [(1, c, t, r, x) for c, last in ((True, "yes"), (False, "no")) for t, r, x in ((0, "user", "hi"), (1, "assistant", last), (2, "user", None))]
    r = preferences.format_preferences(spark.createDataFrame([*rows, rows[0], (None, True, 0, "user", "x")], "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    assert len(r) == 1 and r[0].prompt == "<|user|>\nhi<|end|>\n" and r[0].chosen == "<|assistant|>\nyes<|end|>\n<|user|>\n<|end|>\n"
    assert [r[0].chosen[s.start:s.end] for s in r[0].chosen_trained] == ["yes<|end|>\n"]


def test_empty_tables(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [simhash.near_duplicates(empty), simhash.drop_near_duplicates(empty), repeats.remove_repeats(empty), quality.keep_good_documents(empty),
               mixing.mix_to_weights(empty), private_data.find_personal_data(empty), private_data.mask_personal_data(empty), pieces.encode_pieces(empty, path),
               language_model.score_texts(empty, F.lit(False)), embeddings.near_duplicate_vectors(empty.select("doc_id", F.array().cast("array<double>").alias("v")), "doc_id", "v"),
               url_rules.judge_urls(empty.select(F.col("text").alias("url")), empty.select(F.col("text").alias("url"), F.lit(True).alias("bad")))]
    assert [r.count() for r in results] == [0] * len(results)
