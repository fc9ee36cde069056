"""The corpus pipeline from end to end, on made-up documents."""

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(4)
    say = lambda syllables, n: " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))
    first = say(["the", "of", "ing", "er"], 90)
    rows = [(1, first, "en", "a", 0), (2, first, "en", "a", 0), (3, "123 456", "en", "a", 0), (4, None, None, None, None)]
    rows += [(10 + i, say(["the", "of", "ing", "er", "wh"], 60), "en", "a", 0) for i in range(8)]
    rows += [(30 + i, say(["le", "que", "eau", "oi", "é"], 60), "fr", "b", 0) for i in range(8)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {1, *range(10, 18), *range(30, 38)}
    assert packed.where("doc_id = 1 and piece = 0").count() == 1


def test_stages_keep_every_other_column(spark, tmp_path):
    """Columns with the names that operators use themselves, on texts made up here."""
    names = ["row", "kept", "k", "kept_id", "digest", "others", "low", "spans", "n_bytes", "lang_pred", "score", "found", "key"]
    text = "the quick brown fox and the lazy dog went over the hill to see what the other animals were doing there at noon"
    rows = [(i, f"{text} number {'x' * i}", "en", *([str(i)] * len(names))) for i in range(3)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(f'`{n}` string' for n in names)}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        found = left.collect()
        assert found and all(r[3:] == (str(r.doc_id),) * len(names) for r in found), name


def test_near_duplicates_under_a_shared_id(spark, tmp_path):
    words = [f"word{i}" for i in range(60)]
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "end"])), (2, other), (3, other + " more"), (3, "a b c"), (4, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in left if r.text) == [(1, rows[0][1]), (2, other), (3, "a b c")]
    assert sorted(r.doc_id for r in left if not r.text) == [4, 5]


def test_documents_without_named_languages_stay(spark, tmp_path):
    rows = [(1, "plain words", None), (2, "短い文", None), (3, "123 456", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}
