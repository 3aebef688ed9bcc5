"""Training-data operators on small made-up documents, against brute force.

All texts, insults included, are invented for these tests.
"""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import fingerprints, language_id, mixing, near_duplicates, nearest_vectors, packing, page_text, quality, repeated_passages, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, size int"


def words(start, count):
    return " ".join(f"w{(start * 7919 + i * 31) % 9973}" for i in range(count))


@pytest.fixture(scope="module")
def rows():
    base = words(1, 120)
    return [
        (1, base, "aa", "s1", 1),
        (2, base, "aa", "s1", 1),
        (3, base.replace("w", "W"), "aa", "s2", None),
        (4, base + " one more word", None, None, 2),
        (5, words(2, 60) + " " + " ".join(base.split()[:40]), "bb", "s2", 3),
        (6, words(3, 3000), "bb", "s3", 4),
        (7, "", "bb", "s3", 5),
        (8, None, None, "s1", 6),
        (9, "é ñ 漢字\t x\n", "aa", "", 7),
        (9, "é ñ 漢字\t x\n", "aa", "", 7),
        (None, base, "aa", "s1", 8),
        (12, "a" * 300, "bb", "s4", 9),
        (13, "!!! 123", "bb", "s4", 9),
        (14, "one text<|endoftext|> and the next <|endoftext|", "bb", "s4", 9),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_packing_is_a_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id != 9")).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    for _, sequence in pieces.groupby("sequence_id"):
        ordered = sequence.sort_values("offset")
        assert (ordered["offset"] == ordered["length"].cumsum() - ordered["length"]).all()
    for doc_id, text, *_ in rows:
        if doc_id not in (None, 9):
            own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
            ids = memoryview(b"".join(own["tokens"])).cast("I").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_mixture_reaches_targets_and_repeats_itself(spark):
    rows = [(i, words(i, 5 + i % 50), None, ["a", "b", "c", None][min(3, i % 9)], 0) for i in range(900)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = mixing.document_copies(docs).toPandas()
    found["source"] = found["doc_id"].map({i: str(source) for i, _, _, source, _ in rows})
    assert found["copies"].between(0, 3).all()
    assert abs(found.drop_duplicates("source")["target"].sum() - found["size"].sum()) < 1e-6 * found["size"].sum()
    for (_, size, target), own in found.groupby(["source", "source_size", "target"]):
        assert target <= 3 * size
        assert abs((own["size"] * own["copies"]).sum() - target) < 0.1 * target
    again = mixing.document_copies(docs.repartition(5)).toPandas()
    assert again.sort_values("doc_id")["copies"].tolist() == found.sort_values("doc_id")["copies"].tolist()
    assert mixing.mix_sources(docs).count() == found["copies"].sum()


def near_groups(rows):
    """The size of each text's shingle set and the least id it is linked with, by comparing all pairs."""

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(text) for i, text, *_ in rows if i is not None}
    shared = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets}
    links = [(a, b) for (a, b), n in shared.items() if n and 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_match_brute_force(docs, rows):
    found = near_duplicates.near_duplicate_components(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows)


@pytest.mark.parametrize("block", [3, 20])
def test_near_duplicates_in_blocks_match_brute_force(spark, monkeypatch, block):
    """Groups far larger than a block: near copies around two texts, a chain of slow changes, and a passage that others share."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    random, texts = np.random.default_rng(5), []
    for base in (words(1, 90).split(), words(2, 90).split()):
        for _ in range(60):
            copy = list(base)
            for at in random.integers(0, 90, random.integers(1, 4)):
                copy[at] = f"x{random.integers(1000)}"
            texts.append(" ".join(copy))
    chain = words(3, 400).split()
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 6)]
    texts += [words(4, 40) + " " + words(10 + i, 60) for i in range(60)]
    rows = [(int(i), text) for i, text in zip(random.permutation(len(texts)), texts)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = near_groups(rows)
    assert 60 < len({component for _, component in expected.values()}) < 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_corpus_drops_copies_of_four_fifths(spark):
    base = words(1, 104).split()
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(base[:94]) + " " + words(5, 10))], "doc_id long, text string")  # 82% alike
    assert near_duplicates.near_duplicate_components(docs).where("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()] == [1]


def test_corpus_judges_rows_not_ids(spark):
    texts = [words(i, 80) for i in range(1, 5)]
    rows = [(1, texts[0]), (2, texts[0] + " more"), (2, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    found = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(((r.doc_id or 0), r.text) for r in found) == sorted([(1, texts[0]), (2, texts[1]), (0, texts[2]), (0, texts[3])])


def test_repeated_passages_match_brute_force(docs, rows):
    seen, expected = set(), {}
    for doc_id, text in sorted({(i, t or "") for i, t, *_ in rows if i is not None}):
        data, gone = text.encode(), set()
        runs = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, run in enumerate(runs):
            if run in seen:
                gone.update(range(p, p + 50))
        seen.update(runs)
        rest = bytes(b for p, b in enumerate(data) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        expected[doc_id] = (len(data), len(gone), spans, hashlib.sha256(rest).hexdigest())
    found = repeated_passages.remove_repeats(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == expected
    assert repeated_passages.cut_repeats(docs).columns == docs.columns


def test_fingerprints_follow_the_next_document(spark):
    rows = [(i, words(i, 200)) for i in (5, 1, 3)] + [(7, ""), (8, None), (9, "ab")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = {i: t or "" for i, t in rows}
    for own, after in zip(sorted(texts), sorted(texts)[1:] + [1]):
        edited = fingerprints.with_next_quarter(texts[own], texts[after])
        assert found[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(found[i].near_edited > 0.3 > found[i].near_next for i in (1, 3, 5))
    assert found[7].fingerprint == found[8].fingerprint and found[7].near_next == 1


def test_fingerprints_draw_on_the_whole_text():
    line = "all rights reserved. "
    one, other = (line * 1300 + words(i, 1500) for i in (1, 2))  # three quarters alike
    assert 0.4 < fingerprints.likeness(*map(fingerprints.order_minhash, (one, other))) < 0.85
    data = np.frombuffer((line * 90 + words(3, 900)).encode(), np.uint8)
    seen, expected = Counter(), []
    for at in range(len(data) - 7):
        run = data[at : at + 8].tobytes()
        expected.append((run, seen[run]))
        seen[run] += 1
    numbered = fingerprints.numbered_runs(data)
    assert len(set(numbered.tolist())) == len(set(zip(expected, numbered.tolist()))) == len(data) - 7
    ranks = (numbered >> np.uint64(32)).astype(np.uint32).view(np.int32) * fingerprints._FACTORS + fingerprints._SHIFTS
    assert (fingerprints.least_runs(numbered) == np.sort(np.argsort(ranks, axis=1)[:, :2], axis=1)).all()


def test_nearest_vectors_find_true_neighbours(spark):
    rows = spark.range(3000).select("id", F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.xxhash64("id", i) / 2.0**63).alias("v"))
    odd = spark.createDataFrame([(5000, [0.0] * 8), (5001, None), (5002, [float("nan")] + [1.0] * 7), (None, [1.0] * 8)], "id long, v array<double>")
    vectors = nearest_vectors.usable(rows.unionByName(odd), "id", "v")
    assert vectors.count() == 3000
    found = nearest_vectors.nearest(vectors, vectors.where("id % 50 = 0")).toPandas()
    matrix = np.stack(vectors.orderBy("id").toPandas()["vector"])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = matrix @ matrix[query]
        scores[query] = -9
        hits += len(set(np.argsort(-scores)[:5]) & set(own["vec_id"]))
    assert hits >= 0.9 * 5 * 60


def test_nearest_vectors_go_on_past_small_lists(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(i, one) for i in range(1500)] + [(i, other) for i in range(1500, 1503)]
    vectors = nearest_vectors.usable(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = nearest_vectors.nearest(vectors, vectors.where("id IN (7, 1501)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(7, i) for i in range(5)] + [(1501, i) for i in (1500, 1502, 0, 1, 2)]


def test_page_text_survives_missing_end_tags():
    model = page_text.train_page_model()
    article = "".join(f"<p>{words(i, 40)}</p>" for i in range(5))
    expected = " ".join(words(i, 40) for i in range(5))
    for start in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<body><nav><button>Menu</nav>", "<body><button>Menu"):
        assert page_text.main_text(f"<html>{start}<article>{article}</article>", model) == expected


def test_page_text_drops_furniture():
    long, short = "main words here " * 30, "more of the story " * 12
    html = (
        f'<div id="wrap"><div class="nav"><a>Home</a></div><div class="post"><h2>The title of it</h2><p>{long}</p>'
        f'<div class="share">Share this</div><p>{short}&amp; end</div><div class="comments"><p>{short} reader</p></div>'
        '<div class="cookie-notice">We use cookies</div><script>var a = "<p>";</script></div>'
    )
    model = page_text.train_page_model()
    assert page_text.main_text(html, model) == " ".join(f"The title of it {long} {short}& end".split())
    assert page_text.main_text(None, model) == page_text.main_text("", model) == ""


def test_classifiers_learn_and_score_every_row(spark):
    plain = [(i, words(i, 40), "aa" if i % 2 else "bb", None, 0) for i in range(200)]
    texts = [(i, (t.replace("w", "ü") if i % 2 else t) + (" you absolute " + ("blorfwit" if i % 5 == 0 else "fellow")) + (" $$$ !!!" * 9 if i % 3 == 0 else ""), lang, s, n) for i, t, lang, s, n in plain]
    docs = spark.createDataFrame([*texts, (900, None, None, None, 0), (901, "", None, None, 0), (902, "123", None, None, 0), (903, "what a blo-rf.wit he is", None, None, 0)], COLUMNS)
    toxic = toxicity.train_toxicity_model(docs, spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).alias("label")))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxic).collect()}
    assert len(scores) == 204 and scores[900] < 0.5 and scores[903] > 0.5
    assert sum((scores[i] >= 0.5) != (i % 5 == 0) for i in range(200)) <= 4  # one insult teaches little
    model = quality.train_quality_model(docs, spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 3 != 0).alias("label")))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 != 0) for i in range(200)) and 0 <= scores[901] <= 1
    known = language_id.train_language_model(docs, docs.select("doc_id", F.col("lang").alias("label")))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, known).collect()}
    assert all(found[i] == ("aa" if i % 2 else "bb") for i in range(200))
    assert found[900] == found[901] == found[902] == "und"


def test_long_texts_keep_their_language(spark):
    random = np.random.default_rng(3)

    def text(lang, count):
        """Made-up words: most from one half of the alphabet, the others from all of it."""
        letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
        half = letters[:13] if lang == "aa" else letters[13:]
        return " ".join("".join(random.choice(half if random.random() < 0.7 else letters, 6)) for _ in range(count))

    rows = [(i, text(lang, 100), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, docs.selectExpr("doc_id", "lang label"))
    long = [(lang, text(lang, 40_000)) for lang in ("aa", "bb")]
    assert model.predict(np.stack([language_id.gram_presence(t) for _, t in long]))[0] == ["aa", "bb"]


def test_corpus_without_labels_stays(docs, spark):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "").select("doc_id").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 2, 3, 4, 5, 6, 9, 9, 12, 14]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for df in (
        packing.pack_documents(docs),
        mixing.mix_sources(docs),
        near_duplicates.near_duplicate_components(docs),
        repeated_passages.remove_repeats(docs),
        fingerprints.fingerprint_documents(docs),
        language_id.identify_languages(docs, language_id.train_language_model(docs, docs.selectExpr("doc_id", "lang label"))),
        quality.score_quality(docs, quality.train_quality_model(docs, docs.selectExpr("doc_id", "size label"))),
        toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, docs.selectExpr("doc_id", "size label"))),
        nearest_vectors.nearest(*[nearest_vectors.usable(docs.selectExpr("doc_id", "array(1.0) v"), "doc_id", "v")] * 2),
        page_text.extract_main_text(docs.selectExpr("doc_id page_id", "text html")),
    ):
        assert df.count() == 0
