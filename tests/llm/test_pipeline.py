"""The corpus pipeline from documents to packed sequences. The texts are made up for the test."""

import random

import corpus_pipeline


def test_each_stage_does_its_part(spark, tmp_path, tokenizer_dir):
    r = random.Random(8)
    syllables = [a + b for a in "bcdfglmnprst" for b in ("an", "ore", "ist", "under", "ation")]
    text = lambda n: " ".join("".join(r.choices(syllables, k=2)) for _ in range(n)) + "."
    passage, line = text(60), text(12)
    good = [f"{text(60)}\n{text(40)}" for _ in range(80)]
    good[10] = good[3].replace(" ", "  ")               # the same words, spaced apart
    good[20] = f"{text(50)}\n{line}\n{text(50)}"
    good[21] = f"{text(50)}\n{line}\n{text(50)}"        # a line that stands in an earlier document
    good[30] = f"{text(50)} {passage} {text(50)}"
    good[31] = f"{text(50)} {passage} {text(50)}"       # a passage of an earlier document
    junk = ["$$$ BUY!! " * r.randint(10, 60) for _ in range(40)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(good + junk)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80)) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    kept, results = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        results[name] = {x.doc_id: x.text for x in kept.collect()}
    assert set(results["quality classifier"]) == set(range(80))
    assert line in results["line dedup"][20] and line not in results["line dedup"][21]
    assert set(results["near-duplicate removal"]) == set(range(80)) - {10}
    last = results["passage dedup"]
    assert passage in last[30] and passage[30:-30] not in last[31]
    assert all(last[i] == good[i] for i in range(80) if i not in (10, 21, 31))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {x.doc_id for x in packed} == set(last) and max(x.offset + x.length for x in packed) <= 1024
