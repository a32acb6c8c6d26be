from pyspark.sql import functions as F

import corpus_pipeline

from .texts import ODD, documents, invented


def test_stages_keep_clean_documents(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy("item_id").first().text
    clean = [f"{i} " + " ".join(f"w{i}x{k}" for k in range(40)) for i in range(20)]
    texts = [*clean, clean[0], clean[1] + " more", f"before {item} after", *ODD[:4]]
    rows = documents(spark, texts, lang=["en"] * len(texts), source=[f"s{i % 3}" for i in range(len(texts))])
    docs = rows.withColumn("n_chars", F.length("text"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        if name != "sharding":
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert sorted(r.doc_id for r in docs.collect()) == list(range(20))
    assert docs.where("shard is null").count() == 0


def test_odd_documents_pass_every_stage_alone(spark, data_dir):
    texts = [*ODD, *ODD, *invented(8, 5)]
    docs = documents(spark, texts, lang=[None] * len(texts), source=[None] * len(texts), root=texts)
    lettered = {i for i, text in enumerate(texts) if any(c.isalpha() for c in text or "")}
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            kept = stage(spark, rows, f"{data_dir}/sf0.001").collect()
            if name == "language ID":
                assert {r.doc_id for r in kept} == (lettered if rows is docs else set())


def test_documents_without_labels_stay(spark):
    texts = ["plain words", None, "", "12 34 !", "слово", "x"]
    kept = corpus_pipeline.keep_languages(spark, documents(spark, texts, lang=[None] * len(texts)), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_shards_keep_the_order_of_the_mix(spark, tmp_path):
    """Later part files are larger, so they are read first."""
    rows = documents(spark, [f"{i} " + "word " * i for i in range(300)])
    rows.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    corpus_pipeline.shard(spark, mixed, "").write.parquet(str(tmp_path / "sharded"))
    sharded = spark.read.parquet(str(tmp_path / "sharded"))
    assert sharded.columns == ["doc_id", "text", "position", "virtual_slot", "shard"]
    assert [r.doc_id for r in sharded.orderBy("position").collect()] == list(range(300))


def test_columns_named_like_those_of_the_stages_pass_unchanged(spark, data_dir, tmp_path):
    names = ["mix_source", "mix_block", "mix_step", "_found", "_row", "_file", "row", "found", "others", "index", "lang_pred", "score"]
    texts = [f"{i} " + " ".join(f"w{i}x{k}" for k in range(20)) for i in range(12)]
    docs = documents(spark, texts, lang=["en", "de"] * 6, source=["s", None] * 6, **{n: [f"{n} {i}" for i in range(12)] for n in names})
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, f"{data_dir}/sf0.001").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == list(range(12))
    assert all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)
