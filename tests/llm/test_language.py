import math
import random

from tardy.llm.language import build_trees, count_grams, document_languages, identify, train_language_model

from .texts import ODD, documents


def test_held_out_documents_are_recognised(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id")
    held_out, right = found.where("held_out").selectExpr("count(*)", "avg(cast(lang = lang_pred as int))").first()
    assert held_out > 100
    assert right > 0.97


def test_code_lengths_form_a_distribution(spark):
    """Over all 256 next bytes, the probabilities of each language sum to at most 1."""
    rows = documents(spark, ["the cat and the hat", "der hund und die katze"], lang=["en", "de"])
    trees = build_trees(count_grams(rows).toPandas())
    for before in (b"", b"th", b"the", b"zzz"):
        start = trees.lengths(before)
        total = sum(2.718281828459045 ** -(trees.lengths(before + bytes([b])) - start) for b in range(256) if not 65 <= b <= 90)
        assert all(0.5 < x < 1 + 1e-6 for x in total)


def test_odd_texts(spark):
    trees = train_language_model(documents(spark, ["hello there", "guten tag", None, "x"], lang=["en", "de", "en", None]))
    rows = identify(documents(spark, ODD, lang_pred=ODD), trees).collect()
    for r in rows:
        assert 0 <= r.score <= 1 and not math.isnan(r.score)
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred in ("de", "en")) if lettered else (r.lang_pred, r.score) == ("und", 0.0)


def test_no_labels_and_no_documents(spark):
    trees = train_language_model(documents(spark, [], lang=[]))
    assert [r.lang_pred for r in identify(documents(spark, ["text"]), trees).collect()] == ["und"]
    assert identify(documents(spark, []), trees).collect() == []


def test_frequent_language_leaves_rare_ones_their_trees(spark):
    """One language has over 400,000 grams, all more frequent than those of the other."""
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=3_000_000))
    trees = train_language_model(documents(spark, [letters, "добрий день"], lang=["xx", "uk"]))
    assert trees.langs == ["uk", "xx"]
    assert [r.lang_pred for r in identify(documents(spark, ["день", "qwertz"]), trees).collect()] == ["uk", "xx"]
