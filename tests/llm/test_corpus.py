"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm import boilerplate, fingerprints, language, mixing, near_duplicates, neighbours, packing, quality, secrets, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, passes string, quota string"


def made_text(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, null and repeated ids, and clashing extra columns."""
    long_text = made_text(1, 30_000)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n ", "en", "a"), (4, "one two", "en", "b"), (5, long_text, "en", "b"),
            (5, long_text, "en", "b"), (None, "no id here at all", "fr", None), (7, made_text(2, 300), "fr", "c"), (8, made_text(2, 300), "fr", "c")]
    return spark.createDataFrame([(i, t, g, s, len(t or ""), "x", "y") for i, t, g, s in rows], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets(spark):
    texts = [(i, made_text(i, 5 + i % 90), "en", "abc"[min(2, i % 5)], 0, "", "") for i in range(900)]
    plan = mixing.mix_sources(spark.createDataFrame(texts, DOCS)).cache()
    per_source = plan.groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    assert abs(sum(r.target for r in per_source) - sum(r["size"] for r in per_source)) < 1e-3
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + mixing.BLOCK_WORDS for r in per_source)
    assert plan.where("taken > 3 * size or taken < 0").isEmpty()
    mixed = mixing.take_mix(spark.createDataFrame(texts, DOCS), plan)
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in per_source)


def test_seats_follow_highest_quotients(spark):
    votes, seats = {1: 5300, 2: 2400, 3: 2300, 4: 0}, 17
    quotients = sorted(((-v / (2 * k + 1), n) for n, v in votes.items() if v for k in range(seats)))[:seats]
    cells = spark.createDataFrame([(n, float(v), seats) for n, v in votes.items()], "key long, votes double, seats long")
    got = {r["key"]: r["quota"] for r in mixing.apportion(cells, "key", "votes", "seats", []).collect()}
    assert got == {n: sum(q[1] == n for q in quotients) for n in votes}


def test_secrets_spans(spark):
    # made-up credentials
    key = "aB3" + "dE5fG7hJ9k" * 4
    text = f"é password= 'hunter22' token=abc AKIA{'Q7' * 8} {'0f' * 12} then {key}." + " filler" * 60 + f" {key}"
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("assign", "password= 'hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 12), ("key", key)]


def test_secrets_link_by_the_gap_between_parts(spark):
    # made-up credentials
    key, name, site = "aB3" + "dE5fG7hJ9k" * 10, "account=somebody", "https://host.example/" + "path/" * 180
    long_key = "xY7" + "dE5fG7hJ9k" * 30
    rows = []
    for parts in ((key, name), (name, key), (site, key), (key, site), (long_key, name), (name, long_key)):
        for gap in (2, 190, 200, 201):
            for lead in (0, 150, 333):
                rows.append((len(rows), " " * lead + parts[0] + " " * gap + parts[1], 2 * (gap <= 200)))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, parts int")).collect()
    assert {r.doc_id: len(r.spans) for r in found} == {i: n for i, _, n in rows}


def test_packing_is_exact_and_tight(spark):
    lengths = {n: random.Random(n).randint(0, 9) for n in range(1, 101)}
    used: dict[int, list] = {}
    for length, first, n, sequence, offset in packing.pack_lengths(lengths, 100):
        for i in range(n):
            used.setdefault(sequence + i, []).append((offset, length, first + i))
    placed = sorted((length, number) for parts in used.values() for _, length, number in parts)
    assert placed == [(length, i) for length, n in sorted(lengths.items()) for i in range(n)]
    for parts in used.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(used) <= 1.05 * sum(k * n for k, n in lengths.items()) / 100 + 1 or len(used) <= sum(n for k, n in lengths.items() if k > 50)


def test_tokens_round_trip(odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text in ("ΟΔΟΣ. á É don't we'LL x'' 日本語 12a_b", "tab\tx\r\ny z \x01 q\x01"):
        assert np.frombuffer(packing.WordCoder(path).ids([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.pack_documents(odd, path, 256).collect()
    want = []
    for row in odd.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(row.doc_id, at // 256, zlib.crc32(ids[at:at + 256].tobytes())) for at in range(0, len(ids), 256)]
    assert sorted(map(repr, want)) == sorted(repr((p.doc_id, p.piece, p.ids_crc32)) for p in pieces)
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)


def test_nearest_recall(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(1500, 16)).astype(np.float32)
    x[100:140] = x[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10, shard_rows=400).collect()
    score = x.astype(float) @ x.astype(float).T
    hits = 0
    for q in range(0, 1500, 20):
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-score[q, i], i))[:10]
        hits += len({f.vec_id for f in found if f.query_id == q} & set(best))
    assert hits >= 0.95 * 10 * 75 and max(f.query_id for f in found) < 1500


def test_winnowing_by_brute_force():
    text = made_text(5, 200)
    hashes = (fingerprints.gram_hashes(text, 7) >> np.uint64(32)).tolist()
    chosen = set()
    for i in range(len(hashes) - 9):
        window = hashes[i:i + 10]
        chosen.add(max(j for j in range(i, i + 10) if hashes[j] == min(window)))
    kept, at = fingerprints.winnow(text, 7, 10)
    assert at.tolist() == sorted(chosen) and kept.tolist() == [hashes[i] for i in sorted(chosen)]
    passage = made_text(6, 30)
    shared = [set(fingerprints.winnow(a + passage + b)[0].tolist()) for a, b in (("abc ", " x"), (made_text(7, 40), made_text(8, 9)))]
    assert len(passage) >= fingerprints.GRAM + fingerprints.WINDOW and shared[0] & shared[1]


def test_near_duplicates_by_brute_force(spark):
    texts = {}
    for group in range(12):
        words = made_text(group, 150).split()
        for copy in range(6):
            r = random.Random(group * 10 + copy)
            texts[group * 10 + copy] = " ".join(w if r.random() > 0.004 * copy else "edited" + str(r.random()) for w in words)
    bags = {i: set(near_duplicates.elements(t).tolist()) for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]):
                old, new = label[j], label[i]
                label = {k: min(old, new) if v in (old, new) else v for k, v in label.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == label
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == set(label.values())


def test_pairs_are_found_among_many_pages_of_one_form(spark):
    form = made_text(1, 300)
    rows = [(i, f"{form} {made_text(100 + i // 2, 10)} {made_text(1000 + i, 32)}") for i in range(200)]
    bags = [set(near_duplicates.elements(t).tolist()) for _, t in rows]
    alike = lambda i, j: len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j])
    assert all(alike(i, j) == (i // 2 == j // 2) for i in range(200) for j in range(i))
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i // 2 * 2 for i in range(200)}


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Copyright 2024 by nobody in particular. All the usual rights are reserved by someone."
    own = {i: made_text(i, 80) + "." for i in range(8)}
    rows = [(i, f"{t}\n{notice.replace('2024', str(2000 + i))}\n{made_text(100 + i, 9)}") for i, t in own.items()]
    copied = made_text(50, 60) + ".\n" + made_text(51, 60)
    rows += [(100 + i, copied) for i in range(9)]
    got = {r.doc_id: r.text for r in boilerplate.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == f"{t}\n{made_text(100 + i, 9)}" for i, t in own.items())
    assert all(got[100 + i] == copied for i in range(9))


def test_lines_recur_however_often_one_holder_is_copied(spark):
    line = "All articles on this site may be shared freely with friends."
    rows = [(i, f"{made_text(i, 80)}.\n{line}") for i in range(10)]
    rows += [(100 + i, rows[0][1]) for i in range(90)]
    got = boilerplate.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 100 and not any(line in r.text for r in got)


def test_a_long_shared_passage_does_not_make_documents_copies(spark):
    for seed in range(3):
        passage = " ".join(made_text(1000 * seed + i, 12) + "." for i in range(30))
        rows = [(i, f"{made_text(1000 * seed + 100 + i, 150)}.\n{passage}") for i in range(4)]
        got = boilerplate.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.text for r in got} == {i: t.split("\n")[0] for i, t in rows}


def test_rows_of_numbers_recur_only_as_written(spark):
    r = random.Random(1)
    rows = [(i, f"{made_text(i, 60)}.\n" + "\n".join(" ".join(str(r.randrange(10**6)) for _ in range(4)) for _ in range(5))
             + f"\n| {i} | {i * i + 7} | 5\n{made_text(50 + i, 9)}") for i in range(12)]
    docs = spark.createDataFrame([(i, t + "\n1 2 3 4 5 6") for i, t in rows], "doc_id long, text string")
    assert {r.doc_id: r.text for r in boilerplate.drop_recurring_lines(docs).collect()} == dict(rows)


def test_passages_recur_in_two_documents_and_short_lines_in_many(spark):
    passage = " ".join(made_text(900 + i, 9) + "." for i in range(7))
    own = {i: made_text(i, 60) + "." for i in range(40)}
    short = " ".join(made_text(990 + i, 9) + "." for i in range(5))  # 45 words: too few for two documents
    rows = [(i, "\n".join([t, "Read more", made_text(100 + i, 9) + ". Oh well. " + made_text(200 + i, 9)]
                          + [passage] * (i < 2) + [short] * (2 <= i < 4))) for i, t in own.items()]
    got = {r.doc_id: r.text for r in boilerplate.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t.replace("\nRead more", "").replace("\n" + passage, "") for i, t in rows}


def test_passages_cover_whole_runs():
    r = random.Random(2)
    for _ in range(200):
        sizes = [r.choice([0, 1, 3, 9, 20, 48, 60]) for _ in range(12)]
        spans = {(first, end) for _, first, end in boilerplate.passages([str(i) for i in range(12)], sizes)}
        long = [(i, j) for i in range(12) for j in range(i + 1, 13) if sum(sizes[i:j]) > boilerplate.PASSAGE_WORDS]
        for i, j in long:
            assert {u for a, b in spans if i <= a and b <= j for u in range(a, b)} >= {u for u in range(i, j) if sizes[u]}


def test_only_the_asked_lengths_are_looked_for():
    r = random.Random(3)
    text = "".join(made_text(i, r.choice([1, 4, 9, 52])) + r.choice([". ", ".  ", "\n", " \n\n"]) for i in range(60))
    parts = boilerplate.BREAK.split(text)
    assert "".join(parts) == text and len(parts) > 100
    found = boilerplate.keys(parts)
    for lengths in ({9}, {4, boilerplate.PASSAGE_WORDS}, {boilerplate.PASSAGE_WORDS + 1}, set()):
        assert boilerplate.keys(parts, lengths) == [k for k in found if k[0] & 255 in lengths]


def test_classifiers_on_held_out_rows(spark):
    r = random.Random(4)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        words = made_text(i, 60).split()
        if bad:
            words[r.randrange(60)] = r.choice(["vilename", "slurword"])  # invented insults
        rows.append((i, " ".join(words).upper() if i % 3 == 0 else " ".join(words), int(bad), int(i % 3 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic long, good long")
    for column, score in (("toxic", lambda d, x: toxicity.score_toxicity(d, x).withColumnRenamed("toxicity", "p")),
                          ("good", lambda d, x: quality.score_quality(d, x).withColumnRenamed("quality", "p"))):
        labels = table.where("doc_id < 400").select("doc_id", F.col(column).alias("label"))
        held = score(table, labels).where("doc_id >= 400").collect()
        assert sum((h.p >= 0.5) == bool(h[column]) for h in held) >= 0.97 * len(held)


def test_neighbours_equal_a_full_comparison():
    r = np.random.default_rng(2)
    weights = np.abs(r.normal(size=(20, 200))) * (r.random((20, 200)) < 0.2)
    weights = (weights / np.maximum(np.linalg.norm(weights, axis=0), 1e-9)).astype(np.float32)
    parts = [weights[:, i:i + toxicity.BLOCK] for i in range(0, 200, toxicity.BLOCK)]
    index = toxicity.ExampleIndex({}, np.ones(20), np.zeros(201), [np.arange(20)] * len(parts), parts,
                                  np.stack([p.max(1) for p in parts], 1), 0.0, 5)
    docs = np.abs(r.normal(size=(40, 20))).astype(np.float32)
    assert np.allclose(index.nearest(docs)[0], -np.sort(-(docs @ weights), axis=1)[:, :5], atol=1e-5)


def test_page_language(spark):
    words = {"aa": "the and of that with from", "bb": "der und das nicht ein mit"}
    docs = spark.createDataFrame([(" ".join(random.Random(i).choices(w.split(), k=50)), g) for g, w in words.items() for i in range(20)], "text string, lang string")
    pages = [(i, f"http://h{g}.example/{i}", f"<html lang='{g}'><p>{' '.join(random.Random(i).choices(w.split(), k=30))}</p>") for g, w in words.items() for i in range(9)]
    pages += [(50, "http://hbb.example/x", ""), (51, None, None)]
    got = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), language.fit_letters(docs)).collect()
    assert len(got) == len(pages) and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang == r.declared for r in got if r.declared) and [r.lang for r in got if r.page_id == 50] == ["bb"]


@pytest.mark.parametrize("name", ["mix", "secrets", "lines", "duplicates", "toxicity", "quality", "fingerprint"])
def test_odd_and_empty_tables(spark, odd, none, name):
    labels = spark.createDataFrame([(4, 1), (7, 0), (None, 1), (8, None)], "doc_id long, label long")
    run = {"mix": mixing.mix_sources, "secrets": secrets.find_secrets, "lines": boilerplate.drop_recurring_lines,
           "duplicates": near_duplicates.duplicate_classes, "toxicity": lambda d: toxicity.score_toxicity(d, labels),
           "quality": lambda d: quality.score_quality(d, labels),
           "fingerprint": lambda d: d.select("doc_id", fingerprints.fingerprint(F.col("text")))}[name]
    assert len(run(odd).collect()) == odd.count()
    assert run(none).collect() == []


def test_words_are_counted_as_written(spark):
    text = "a b c\x0bd\n\n e "
    got = spark.createDataFrame([(text,), (None,)], "t string").select(mixing.word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [len(re.findall("[^\x20\x09-\x0d]+", text)), 0]
