"""Each operator against a plain version, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (class_ngrams, components, compression_rules, exact_dedup, mixing, packing, pairwise_quality,
                        secret_scan, sentence_spans, signature_trees, texts, url_rules)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, row string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def made_up_rows():
    """Prose from a random generator, near copies of it, and texts that are empty, NULL, short, long or repeated."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}x" for k in range(400)] + ["The", "of", "é", "日本", "a"]
    rows = []
    for k in range(40):
        base = [str(w) for w in rng.choice(vocabulary, int(rng.integers(30, 200)))]
        rows.append(" ".join(base) + ".")
        for _ in range(k % 4):
            near = list(base)
            for place in rng.integers(0, len(near), int(rng.integers(0, 4))):
                near[place] = "changed"
            rows.append(" ".join(near) + ".")
    rows += [None, "", " \n\t", "one", "one", "One", "one two", "long " * 30_000, rows[0], rows[0].replace(" ", "\n")]
    return [(k, text, None, None if k % 7 == 0 else f"s{k % 3}", None, "x", "y", None) for k, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_words_and_hashes_agree_with_a_plain_split():
    text = " A b\x0bA b  日本 A\n".encode()
    hashes = texts.word_hashes(text)
    assert len(hashes) == len(text.split()) == 5
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4
    assert len(texts.word_hashes(b" \n")) == len(texts.window_hashes(hashes, 6)) == 0


def test_exact_copies(docs, empty):
    groups = {}
    for doc_id, text, *_ in made_up_rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    found = by_id(exact_dedup.exact_copies(docs, bucket_bytes=2_000))
    assert len(found) == docs.count()
    for text, members in groups.items():
        for _, doc_id in members:
            row = found[doc_id]
            assert (row["keep_id"], row["group_size"]) == (min(members)[1], len(members))
            assert row["kept"] == (doc_id == min(members)[1])
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_repeated_and_null_ids_keep_one_row(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    found = exact_dedup.exact_copies(rows).collect()
    assert sorted(row["group_size"] for row in found) == [1, 3, 3, 3]
    assert sum(row["kept"] for row in found) == 2


def test_directory_splits_until_buckets_fit():
    owner = exact_dedup.directory(np.array([9, 1, 1, 1, 0, 0, 1, 1]), 4)
    assert owner.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def plain_components(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        found = words(text)
        sets[doc_id] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    label = {doc_id: doc_id for doc_id in sets}
    for one, two in itertools.combinations(sets, 2):
        if sets[one] and 100 * len(sets[one] & sets[two]) >= 80 * len(sets[one] | sets[two]):
            low, high = sorted((label[one], label[two]))
            label = {doc_id: low if at == high else at for doc_id, at in label.items()}
    return {doc_id: (len(found), label[doc_id]) for doc_id, found in sets.items()}


@pytest.mark.parametrize("tree_shingles", [2_000_000, 150])
def test_similar_groups_equal_all_pairs(docs, tree_shingles):
    found = by_id(signature_trees.similar_groups(docs, tree_shingles=tree_shingles))
    assert {k: (row["n_shingles"], row["component_id"]) for k, row in found.items()} == plain_components(made_up_rows())


def test_similar_groups_of_no_rows(empty):
    assert signature_trees.similar_groups(empty).count() == 0


def test_signature_tree_loses_no_pair():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(1, 2**62, 60).astype(np.uint64)) for _ in range(12)]
    sets = [np.unique(np.concatenate([b[k:], rng.integers(1, 2**62, k).astype(np.uint64)])) for b in base for k in range(0, 12, 3)]
    pairs = set(signature_trees.SignatureTree(sets).candidates(80, np.arange(len(sets))))
    for one, two in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[one], sets[two]))
        if 100 * shared >= 80 * (len(sets[one]) + len(sets[two]) - shared):
            assert (one, two) in pairs
    assert len(pairs) < len(sets) * (len(sets) - 1) / 8


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    found = {row["node"]: row["component"] for row in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 130)} | {199: 199, 200: 199}


def test_mix_meets_targets(docs, empty):
    found = mixing.mix_sources(docs, [5, 2, 1]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    sources = {row[0]: row[3] for row in made_up_rows()}
    for row in found:
        source = sources[row["doc_id"]]
        sizes[source] += row["size"]
        taken[source] += row["taken"]
        target[source] = row["target"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    # Four sources with weights 5, 2, 1 and, for NULL, 5 again; full sources pass on what they cannot take.
    weights, total = dict(zip(sorted(s for s in sizes if s) + [None], [5, 2, 1, 5])), sum(sizes.values())
    expected, full = {}, set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        expected = {s: 3 * sizes[s] if s in full else left * w / sum(weights[o] for o in weights if o not in full) for s, w in weights.items()}
        above = {s for s in weights if expected[s] > 3 * sizes[s] * (1 + 1e-9)}
        if not above:
            break
        full |= above
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 1
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect())
    assert mixing.mix_sources(empty, [5, 2, 1]).count() == 0
    assert mixing.repeat_to_mix(docs, [5, 2, 1]).columns == docs.columns


def test_packing_covers_every_token_once(docs, empty):
    found = packing.pack(docs, max_length=100, buckets=4, batch_tokens=500).collect()
    covered, batches = Counter(), {}
    for row in found:
        covered[row["doc_id"]] += row["length"]
        assert row["length"] <= row["bucket_length"] <= 100
        batches.setdefault((row["bucket_length"], row["batch"]), []).append(row["place"])
    assert covered == {k: len(words(text)) for k, text, *_ in made_up_rows() if words(text)}
    assert all(sorted(places) == list(range(len(places))) and len(places) * size <= 500 for (size, _), places in batches.items())
    assert packing.pack(empty).count() == 0


def test_bucket_boundaries_are_optimal():
    lengths, counts = np.array([1, 2, 5, 6, 9, 12]), np.array([5, 1, 7, 2, 1, 3])

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= size) - size) for size, n in zip(lengths, counts))

    best = min(padding((*some, 12)) for some in itertools.combinations(lengths[:-1], 2))
    assert padding(packing.bucket_boundaries(lengths, counts, 3)) == best
    assert packing.bucket_boundaries(lengths, counts, 99) == lengths.tolist()


def test_compression_rules(docs, spark, empty):
    text = "a b c a b c\n# x|y\nd é\nd é\n"
    odd = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(compression_rules.judge_texts(odd).collect())
    assert first[1:6] == (12, 14, 2, 1, 6) and first["base_failed"] and second[1:6] == (0, 0, 0, 0, 0) and not second["kept"]
    noise = "".join(chr(c) for c in np.random.default_rng(1).integers(0x4E00, 0x9000, 3000))
    spread = " ".join(noise[k:k + 20] for k in range(0, 3000, 20))
    lines = "\n".join(f"item {k % 10} is the same as all the other items but {k}" for k in range(400))
    prose = made_up_rows()[0][1]
    verdicts = by_id(compression_rules.judge_texts(spark.createDataFrame([(1, spread), (2, lines), (3, prose)], "doc_id long, text string")))
    assert [verdicts[k]["kept"] for k in (1, 2, 3)] == [False, False, True]
    assert compression_rules.judge_texts(empty).count() == 0


def test_noise_and_repetition_fail_at_every_length(spark):
    # Noise and repetitive text are made up for the test.
    rng = np.random.default_rng(4)
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    sizes = [600, 1000, 2000, 4500, 9000, 20_000, 40_000, 90_000, 180_000]
    noise = [" ".join("".join(rng.choice(letters, 8)) for _ in range(size // 9)) for size in sizes]
    hexadecimal = [" ".join("".join(rng.choice(letters[:6] + letters[52:], 8)) for _ in range(size // 9)) for size in sizes[4:]]
    phrases = [" ".join(f"{a}{b}" for a, b in zip(rng.choice(["the same", "an equal"], 12), rng.integers(0, 40, 12))) for _ in range(4000)]
    repetitive = [" ".join(phrases)[:size] for size in sizes]
    rows = list(enumerate(noise + hexadecimal + repetitive))
    found = by_id(compression_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert not [(k, len(text), found[k]["whole_ratio"]) for k, text in rows if found[k]["kept"]]
    assert not any(found[k]["base_failed"] for k in range(len(noise + hexadecimal)))


def test_fitted_limits_follow_the_corpus(spark):
    rng = np.random.default_rng(6)
    prose = [(k, " ".join(rng.choice([f"word{n}" for n in range(300)], 150))) for k in range(250)]
    docs = spark.createDataFrame(prose, "doc_id long, text string")
    fitted = compression_rules.fit_bands(docs, docs)
    changed = [(new, old) for new, old in zip(fitted, compression_rules.BANDS) if new != old]
    assert len(changed) == 1 and changed[0][0][0] == 800
    assert compression_rules.judge_texts(docs, bands=fitted).where("kept").count() == 250
    assert compression_rules.fit_bands(docs, docs.limit(0)) == compression_rules.BANDS


def test_repeated_passages_leave_only_their_first_place(spark, empty):
    passage = " ".join(f"Sentence {k} of the passage tells about item {k * k} at length." for k in range(6))
    rows = [(1, f"Intro one stands alone here. {passage} End one."), (2, f"Another start without relation. {passage}\nEnd two."),
            (3, f"{passage} Middle. {passage}"), (4, None), (5, "Short. Short. Short."), (None, passage)]
    found = by_id(sentence_spans.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["text"] == rows[0][1] and found[5]["text"] == rows[4][1] and found[None]["text"] == passage
    assert found[2]["text"] == "Another start without relation. End two." and found[2]["n_removed"] == 6
    assert found[3]["text"] == "Middle. " and (found[4]["text"], found[4]["n_sentences"]) == ("", 0)
    own = sentence_spans.cut_repeated_passages(spark.createDataFrame(rows[2:3], "doc_id long, text string")).first()
    assert own["text"] == passage + " Middle. "
    assert sentence_spans.cut_repeated_passages(empty).count() == 0


def test_passages_inside_long_sentences_are_cut(spark):
    passage = [f"p{k}" for k in range(51)]
    rows = [(0, " ".join([*(f"a{k}" for k in range(33)), *passage, *(f"b{k}" for k in range(40))]))]
    rows += [(n, " ".join([*(f"c{n}x{k}" for k in range(n)), *passage, *(f"d{n}x{k}" for k in range(60 - n))])) for n in range(1, 60)]
    found = by_id(sentence_spans.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0]["text"] == rows[0][1]
    for n, text in rows[1:]:
        left = found[n]["text"].split()
        assert len(set(passage) - set(left)) >= 20 and set(text.split()) - set(left) <= set(passage)
        assert (found[n]["n_sentences"], found[n]["n_removed"]) == (1, 1)


def test_short_sentences_at_the_end_of_a_passage_are_cut(spark):
    passage = " ".join(f"Sentence {k} of the passage tells about item {k * k} at length." for k in range(5)) + " It ends. So it does. Quite."
    rows = [(1, f"{passage} One text goes on like this."), (2, f"{passage} Another has its own words here."), (3, f"Before. {passage}")]
    found = by_id(sentence_spans.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k]["text"] for k in (1, 2, 3)] == [rows[0][1], "Another has its own words here.", "Before. "]


def test_overlapping_repeats_keep_their_first_place(spark):
    row = sentence_spans.cut_repeated_passages(spark.createDataFrame([(1, "long " * 300)], "doc_id long, text string")).first()
    assert row["text"] == "long " * 20


def test_quality_ranks_held_out_texts(spark, empty):
    rng = np.random.default_rng(5)
    junk = [" | ".join(rng.choice(["buy", "now", "free"], 30)) for _ in range(40)]
    prose = [" ".join(rng.choice([f"word{k}" for k in range(300)], 60)) + "." for _ in range(120)]
    rows = [(k, text, int(k >= 40)) for k, text in enumerate(junk + prose)]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows] + [(None, 1), (900, None)], "doc_id long, quality int")
    model = pairwise_quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    found = by_id(docs.select("doc_id", model.score().alias("score")))
    assert sum((found[k]["score"] >= pairwise_quality.CUT) == (q == 1) for k, _, q in rows if k % 2) >= 78
    assert 0 <= found[900]["score"] == found[901]["score"] <= 1
    blank = pairwise_quality.fit_quality(empty, labels)
    assert docs.where(blank.score() >= pairwise_quality.CUT).count() == docs.count()


def test_quality_learns_from_every_label(spark, monkeypatch):
    # Made-up words, more labels than fit in a group; one text in 50 is bad and has symbols.
    monkeypatch.setattr(pairwise_quality, "GROUP_ROWS", 2_000)
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat_ws(if(id % 50 = 0, ' # ', ' '), sha2(string(id), 256), "
                                          "substring(sha2(string(-id), 256), 1, cast(5 + id % 59 AS int)), 'end') AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 50 != 0) AS quality")
    model = pairwise_quality.fit_quality(docs, labels)
    found = docs.where(model.score() < pairwise_quality.CUT)
    assert found.count() == found.where("doc_id % 50 = 0").count() == 500


def test_class_model_against_plain_unigrams(docs, empty):
    held = F.col("doc_id") % 4 == 1
    found = by_id(class_ngrams.score_texts(docs, held))
    tokens = {row[0]: [*words(row[1]), None] for row in made_up_rows()}
    counts = Counter(t for k, some in tokens.items() if k % 4 != 1 for t in some)
    total = sum(counts.values())
    for k, some in tokens.items():
        row, scale = found[k], total + 0.5 * (len(counts) + 1)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / scale) for t in some))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(some), sum(t in counts for t in some), total)
        assert row["score"] < 0
    assert class_ngrams.score_texts(empty, held).count() == 0


def test_rules_follow_canonical_links(spark):
    # All addresses and pages are made up for the test.
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("good.example", "/ok", "allow"), ("example", "/x/", "block")],
                                  "host string, path string, verdict string")
    pages = [(1, "http://Www.bad.example/a?b", None), (2, "https://alias.test/1", '<link href="https://bad.example/a" rel=canonical>'),
             (3, "https://alias.test/2", '<meta http-equiv="refresh" content="0; url=/1">'), (4, "https://alias.test/3", ""),
             (5, "https://other.test/", '<link rel="canonical" href="//good.example/ok">'), (6, "http://good.example/ok/1", None),
             (7, None, None), (8, "no address", "<html>"), (9, "http://c.example/x/?q", None), (9, "http://c.example/x/?q", None),
             (10, "https://alias.test/3/?utm_source=a#top", '<link rel="canonical" href="https://c.example/x/">')]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert len(found) == len(pages)
    verdicts = {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in found}
    assert verdicts[1] == ("www.bad.example", "/a", "bad.example/", "block")
    assert [verdicts[k][3] for k in (2, 3, 4, 5, 6, 9)] == ["block", "block", "block", "allow", "allow", "block"]
    assert verdicts[7] == verdicts[8] == ("", "", None, "allow")
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules).count() == 0


def test_forest_tells_keys_from_long_words(spark, empty):
    # All credentials here come from a random generator; none is real.
    rng = np.random.default_rng(9)
    keys = ["".join(rng.choice(list("0123456789abcdefXYZ"), 32)) for _ in range(60)]
    long_words = ["".join(rng.choice(["tion", "and", "ing", "ment", "the"], 6)) for _ in range(60)]
    rows = [(k, f"set api_key = \"{key}\" here") for k, key in enumerate(keys)] + [(100 + k, f"we say {w} often") for k, w in enumerate(long_words)]
    docs = spark.createDataFrame(rows + [(500, None), (501, "")], "doc_id long, text string")
    found = secret_scan.candidates(docs)
    assert found.count() == 120
    model = secret_scan.fit_forest(found.where("doc_id % 2 = 0").withColumn("is_secret", F.col("doc_id") < 100))
    verdicts = secret_scan.scan_secrets(docs, model).where("doc_id % 2 = 1").collect()
    assert all(row["is_secret"] == (row["doc_id"] < 100) for row in verdicts) and len(verdicts) == 60
    assert secret_scan.scan_secrets(empty, model).count() == 0


def test_every_key_of_a_word_is_a_candidate(spark):
    # All credentials and addresses here are made up for the test.
    one, two = "q7Zr" * 6, "0f9e8d7c" * 4
    rows = [(1, f'see {{"id":"{one}","token":"{two}"}} now'), (2, f"https://made-up.test/a-long-path/of-a-page?t={two}"), (3, f"{one}.{two}="),
            (4, f"key={one}")]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["word_no"], row["match_no"], row["candidate"]) for row in found) == [
        (1, 1, 0, one), (1, 1, 1, two), (2, 0, 0, "test/a-long-path/of-a-page"), (2, 0, 1, two), (3, 0, 0, one), (3, 0, 1, two + "="), (4, 0, 0, one)]
    assert {(row["doc_id"], row["match_no"]) for row in found if row["secret_near"]} == {(1, 0), (1, 1), (4, 0)}


def test_without_findings_every_candidate_counts(spark, empty):
    nothing = secret_scan.candidates(empty).withColumn("is_secret", F.lit(True))
    assert secret_scan.fit_forest(nothing) is None
    docs = spark.createDataFrame([(1, "made-up key " + "q7Zr" * 6), (2, "plain prose")], "doc_id long, text string")
    assert [(row["doc_id"], row["probability"], row["is_secret"]) for row in secret_scan.scan_secrets(docs, None).collect()] == [(1, 1.0, True)]
    assert secret_scan.scan_secrets(empty, None).count() == 0


def test_copies_of_a_document_are_packed_apart(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "repeat('w ', 20 + cast(id % 9 AS int)) AS text")
    twice = docs.union(docs)
    found = packing.pack(twice, buckets=2, batch_tokens=280).groupBy("doc_id").agg(F.count_distinct("bucket_length", "batch").alias("batches"))
    assert found.count() == 500 and found.where("batches = 2").count() > 450


def test_rows_without_an_id_stay_or_go_together(spark):
    text = " ".join(f"w{k}" for k in range(40))
    keep = lambda rows: sorted((row["doc_id"] or 0, row["size"]) for row in signature_trees.keep_one_per_group(
        spark.createDataFrame(rows, "doc_id long, text string, size int")).collect())
    assert keep([(1, text, 0), (2, text + " end", 1), (None, text, 2), (3, "else", 3)]) == [(1, 0), (3, 3)]
    assert keep([(1, text, 0), (None, text, 2), (None, "else", 3)]) == [(0, 2), (0, 3), (1, 0)]
