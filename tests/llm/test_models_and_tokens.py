"""Encoders, packing, learned models, quality rules and URL lists on rows made up for the tests."""

import datetime as dt
import random
import zlib

import numpy as np
import pytest

from souqflow.llm import language_id, packing, quality_model, quality_rules, unigram, url_lists

ODD = [None, "", " ", "a  b\n\nc", "▁ marks ▁▁x", "emoji 😀 and é", "x" * 5000, "<|endoftext|> inside", "I'm 12 ٣٤ ½"]


def test_unigram_round_trip_and_best_path(make_docs, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    encoded = unigram.encode_documents(make_docs(ODD), model)
    out = {r.doc_id: r.text for r in unigram.decode_documents(encoded, model).collect()}
    assert out == {i: t or "" for i, t in enumerate(ODD)}
    vocabulary = unigram.load_vocabulary(model)
    scores = {vocabulary.pieces[i].decode(): s for i, s in enumerate(vocabulary.scores)
              if i not in vocabulary.byte_ids and vocabulary.pieces[i]}
    word = "internationalisation"
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max(best[s] + scores[word[s:end]] for s in range(end) if word[s:end] in scores)
    ids, _ = unigram.encode_words([word.encode()], vocabulary)
    assert vocabulary.scores[ids].sum() == pytest.approx(best[-1])
    house = unigram.encode_words(["▁house".encode()], vocabulary)[0]
    assert [vocabulary.pieces[i] for i in house] == [b" house"]  # not spelled in shorter, earlier pieces


def test_long_texts_come_back_in_parts(make_docs, tokenizer_dir):
    model, r = f"{tokenizer_dir}/piece_bpe_32k.model", random.Random(12)
    texts = [" ".join(r.choices(["alpha", "beta", "été", ""], k=r.choice([0, 5, 400_000]))) for _ in range(12)]
    rows = unigram.decode_documents(unigram.encode_documents(make_docs(texts).coalesce(1), model), model).collect()
    assert {x.doc_id: x.text for x in rows} == dict(enumerate(texts)) and len(rows) == 12


def test_decoding_of_odd_ids(spark, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    _, _, byte_ids, normal = unigram.load_pieces(model)
    a, house = normal["▁a".encode()], normal["▁house".encode()]
    rows = [(0, None), (1, []), (2, [a, None, 1, house]), (3, [int(byte_ids[255]), a]), (None, [house]), (2, [a])]
    got = unigram.decode_documents(spark.createDataFrame(rows, "doc_id long, ids array<int>"), model).collect()
    assert [r.text for r in got] == [None, "", "a house", "\ufffd a", "house", "a"]


def test_log_scores_of_ranks_are_shares():
    assert np.exp(unigram.log_scores(np.array([0.0, -2, -1]))) == pytest.approx([6 / 11, 2 / 11, 3 / 11])
    assert unigram.log_scores(np.array([-1.5, -0.3])).tolist() == [-1.5, -0.3]


def test_packing(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    r = random.Random(1)
    made = ODD + [" ".join(r.choices(["alpha", "beta", "gamma"], k=r.randint(1, 900))) for _ in range(300)]
    rows = packing.pack_documents(make_docs(made), f"{tokenizer_dir}/byte_bpe_50k.tiktoken", length=256).collect()
    encoder, by_doc, by_sequence = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    total = 0
    for i, text in enumerate(made):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        at, total = 0, total + len(ids)
        for n, piece in enumerate(sorted(by_doc[i], key=lambda p: p.piece)):
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.piece, piece.start, piece.ids_crc32) == (n, at, zlib.crc32(part))
            assert n == 0 or piece.length == 256
            at += piece.length
        assert at == len(ids) and (len(by_doc[i]) == 1 or len(ids) > 256)
    for places in by_sequence.values():
        ends = [0]
        for offset, size in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= 256
    assert len(by_sequence) <= 1.03 * total / 256 + 1


def test_long_white_space_keeps_its_ids(tokenizer_dir):
    from tokenizers import Tokenizer

    encoder, encoding = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), packing.load_encoding(
        f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    for text in (" " * 2_000_000, "\n" * 2_000_000, "a" + " " * 10_001 + "b", "a" + "\n" * 12_000 + "b " + " \t" * 9_000,
                 "a." + " " * 9_999 + "\nb", "\u3000" * 11_000 + "'s", "x" + "\x1c" * 11_000 + " y"):
        assert packing.encode(encoding, text) == encoder.encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece_once():
    r = random.Random(2)
    for _ in range(20):
        counts = {r.randint(1, 64): r.randint(1, 2000) for _ in range(r.randint(1, 40))}
        room = {}
        for size, (rank, sequence, offset) in packing.plan_sequences(counts, 64, 8).items():
            ends = np.r_[rank[1:], counts[size]]
            assert rank[0] == 0 and (ends > rank).all()
            for a, b, s in zip(rank, ends, sequence):
                for q in range(b - a):
                    room[s + q] = room.get(s + q, 0) + size
        assert sum(room.values()) == sum(k * n for k, n in counts.items()) and max(room.values()) <= 64


def test_languages_of_unseen_texts(make_docs):
    r = random.Random(3)
    words = {"en": "the house and river with some light over".split(), "de": "das haus und fluss mit etwas licht über".split()}
    rows = [(lang, " ".join(r.choices(w, k=40))) for lang, w in words.items() for _ in range(30)]
    docs = make_docs([t for _, t in rows]).drop("lang")
    labelled = docs.sparkSession.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string")
    learned = language_id.learn_dictionaries(docs.join(labelled, "doc_id").where("doc_id % 2 = 0"))
    out = {x.doc_id: x for x in language_id.identify_languages(make_docs([t for _, t in rows] + [None, "", "123 !"]), learned).collect()}
    assert [out[i].lang_pred for i in range(63)] == [lang for lang, _ in rows] + ["und"] * 3
    assert all(0 <= x.score <= 1 for x in out.values()) and not out[62].accepted
    assert language_id.identify_languages(make_docs(["text"]), {}).first().lang_pred == "und"


def test_languages_are_learned_from_whole_texts(make_docs):
    r = random.Random(10)
    header = " ".join(r.choices("home menu search login terms privacy contact".split(), k=9000))
    words = {"en": "the house and river with some light over".split(), "de": "das haus und fluss mit etwas licht über".split()}
    texts = [(lang, header + " " + " ".join(r.choices(w, k=30000))) for lang, w in words.items() for _ in range(3)]
    docs = make_docs([t for _, t in texts]).drop("lang")
    langs = docs.sparkSession.createDataFrame([(i, lang) for i, (lang, _) in enumerate(texts)], "doc_id long, lang string")
    learned = language_id.learn_dictionaries(docs.join(langs, "doc_id"))
    new = make_docs([" ".join(r.choices(w, k=60)) for w in words.values()])
    out = sorted(language_id.identify_languages(new, learned).collect())
    assert [(x.lang_pred, x.accepted) for x in out] == [("en", True), ("de", True)]


def test_quality_model_drops_noise(make_docs, spark):
    r = random.Random(4)
    good = [" ".join(r.choices("calm river under bright morning light".split(), k=60)) for _ in range(200)]
    bad = ["$$$ BUY!! " * r.randint(10, 60) for _ in range(100)]
    docs = make_docs(good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)], "doc_id long, quality int")
    kept = {x.doc_id for x in quality_model.keep_good_documents(docs, labels).collect()}
    assert set(range(200)) <= kept and not kept & set(range(200, 300))
    assert quality_model.keep_good_documents(docs, labels.limit(0)).count() == 302
    few = labels.where("quality = 1").limit(8).union(labels.where("quality = 0").limit(30))
    assert quality_model.keep_good_documents(docs, few).count() == 302
    rare = labels.where("quality = 1").union(labels.where("quality = 0").limit(12))
    clashing = docs.withColumnRenamed("kept", "quality")
    some = quality_model.fit_quality_model(clashing, rare, labelled=60)
    kept = {x.doc_id for x in quality_model.score_quality(clashing, some).where("kept").collect()}
    assert set(range(200)) <= kept and not kept & set(range(200, 300))


def test_views_learn_from_all_other_documents(make_docs):
    r = random.Random(9)
    docs = make_docs([" ".join(r.choices(["calm", "river", "$$$", "BUY"], k=r.randint(1, 60))) for _ in range(70)])
    features = quality_model._features(docs)
    weights = [np.random.default_rng(i).normal(size=n + 1) for i, n in enumerate(
        (quality_model.TEXT_FEATURES, quality_model.METADATA_FEATURES))]
    views = quality_model._views([x.views for x in features.collect()])
    taught = quality_model._exchange(features.repartition(5), weights)
    for pupil, teacher in ((0, 1), (1, 0)):
        chance = [quality_model._chance(quality_model._odds(x, w)) for x, w in zip(views, weights)]
        sure = (chance[teacher] > quality_model.SURE) | (chance[teacher] < 1 - quality_model.SURE)
        x = np.column_stack([views[pupil], np.ones(70)])
        slope = sum((x[i] * ((chance[teacher][i] > 0.5) - chance[pupil][i]) for i in np.flatnonzero(sure)), np.zeros(x.shape[1]))
        assert taught[pupil][0] == sure.sum() and taught[pupil][1] == pytest.approx(slope)


def test_quality_rules(make_docs):
    r = random.Random(5)
    made = [" ".join(r.choices([a + b for a in "bcdfglmnprst" for b in ("an", "ore", "ist", "u")], k=80)) for _ in range(300)]
    made += ["&#$ | " * 2 + " ".join(f"w{i}$$$$" for i in range(50)), "same words here again now " * 20, "too short", None, ""]
    out = {x.doc_id: x for x in quality_rules.apply_quality_rules(make_docs(made)).collect()}
    assert all(out[i].kept for i in range(300)) and not any(out[i].kept for i in range(300, 305))
    assert (out[300].n_symbols, out[300].base_failed) == (2 * 4 + 200, False)
    assert (out[301].n_words, out[301].n_repeat_words, out[301].base_failed) == (100, 100, True)
    assert tuple(out[303])[1:6] == (0, 0, 0, 0, 0)


def test_each_learned_limit_rejects_alone(make_docs):
    r = random.Random(6)
    words = [a + b for a in "bcdfglmnprst" for b in ("an", "ore", "ist", "under", "ation")]
    text = lambda n: " ".join(r.choices(words, k=n))
    phrase, line = text(9), text(4)
    clean = [text(r.randint(60, 200)) for _ in range(300)]
    clean += [f"{phrase} {text(80)} {phrase}", f"{line}\n{text(60)}\n{line}", text(12) + " &"]
    junk = {"short words": " ".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=60)),
            "long words": " ".join(a + b for a, b in zip(r.choices(words, k=60), r.choices(words, k=60))),
            "symbols": text(42) + " " + text(18).replace(" ", "# "),
            "repeated lines": "\n".join(f"{line}\n{text(20)}" for _ in range(4)),
            "repeated words": " ".join([phrase, text(90), phrase, text(90), phrase, text(5), phrase])}
    out = {x.doc_id: x for x in quality_rules.apply_quality_rules(make_docs(clean + list(junk.values()))).collect()}
    assert [i for i in range(len(clean)) if not out[i].kept] == []
    for i, kind in enumerate(junk, len(clean)):
        assert (out[i].base_failed, out[i].kept) == (False, False), kind


def test_url_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame([("Bad.example", "block", day(5)), ("bad.example", "remove", day(9)),
                                     ("ok.bad.example", "allow", day(6)), (None, "block", day(1))],
                                    "domain string, action string, listed_at timestamp")
    rows = [("http://bad.example/x", 4, True), ("http://bad.example/x", 5, False), ("https://www.BAD.example:80/", 8, False),
            ("http://bad.example/x", 9, True), ("http://ok.bad.example", 7, True), ("http://ok.bad.example", 5, False),
            ("http://notbad.example", 6, True), (None, 6, True), ("no url", 6, True), ("http://bad.example/x", 5, False)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n, _) in enumerate(rows)],
                                     "page_id long, url string, fetched_at timestamp")
    out = {r.page_id: r.kept for r in url_lists.judge_captures(captures, entries).collect()}
    assert out == {i: keep for i, (*_, keep) in enumerate(rows)}
    assert url_lists.judge_captures(captures, entries.limit(0)).where("kept").count() == len(rows)


def test_url_verdicts_match_a_walk_over_all_entries(spark):
    r = random.Random(8)
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(hours=9 * n)
    domains = ["com", "a.com", "b.a.com", "c.com", "x.b.a.com", "org"]
    entries = [(r.choice(domains), r.choice(["block", "allow", "remove"]), day(r.randint(0, 20))) for _ in range(60)]
    pages = [(i, r.choice([*domains, "z.a.com", "y.x.b.a.com", "net", "acom"]), day(r.randint(0, 24))) for i in range(400)]
    want = {}
    for page, host, at in pages:
        active = []
        for domain in domains:
            past = [(-when.timestamp(), action) for d, action, when in entries if d == domain and when <= at]
            if (host == domain or host.endswith("." + domain)) and past and min(past)[1] != "remove":
                active.append((len(domain), domain, min(past)[1]))
        want[page] = max(active)[1:] if active else (None, None)
    out = url_lists.judge_captures(
        spark.createDataFrame([(i, f"https://{h}/p", at) for i, h, at in pages], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")).collect()
    assert {x.page_id: (x.domain, x.action) for x in out} == want
    assert all(x.kept == (x.action != "block") for x in out) and len(out) == 400
