"""The stages of the corpus pipeline on small tables with missing and repeated rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.conftest import sentence, table


def test_stages_take_effect_and_keep_clean_documents(spark, texts, tmp_path):
    rng = random.Random(4)
    item = sentence(rng, 25)
    clean = sentence(rng, 120)
    # the password is invented
    texts = [*texts, f"{clean[:300]} {item}", f"{clean} password=abc123def {sentence(rng, 80)}"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, texts)
    docs = docs.unionAll(docs.where("doc_id = 20"))
    kept = {}
    for name, stage in pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
    last = len(texts) - 1
    assert set(range(40)) <= set(kept["quality_rules"]) and kept["quality_rules"].count(20) == 2
    assert set(kept["near_duplicates"]) & {0, 40, 41, 52} == {0} and kept["near_duplicates"].count(20) == 1
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {last - 1}
    masked = spark.read.parquet(f"{tmp_path}/secrets").where(f"doc_id = {last}").first()
    assert "abc123def" not in masked.text and masked.n_chars == len(masked.text)
    assert docs.where("not restored").count() == 0


def test_stages_take_empty_tables_and_missing_ids(spark, texts, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    unnamed = table(spark, texts[:10]).withColumn("doc_id", F.lit(None).cast("long"))
    for docs, count in ((table(spark, []), 0), (unnamed, 10)):
        for _, stage in pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            assert out.count() == count
            docs = out if "text" in out.columns else docs


def test_columns_of_any_name_keep_their_values(spark, texts, tmp_path):
    """Also with repeated rows, which take a way of their own."""
    spark.createDataFrame([(1, "none of this")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["gone", "_copy", "copy", "_repetition", "found", "_secrets", "secrets", "masked", "document", "key", "row", "whole", "strong"]
    # the password is invented
    docs = table(spark, [*texts, sentence(random.Random(1), 60) + " password=abc123def"])
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names if name not in docs.columns))
    docs = docs.unionAll(docs.where("doc_id = 20"))
    for _, stage in pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        assert docs.count() == docs.where(" and ".join(f"{name} = concat('{name}', doc_id)" for name in names if name in columns and name != "row")).count() > 30


def test_a_run_goes_on_after_its_last_finished_stage(spark, texts, tmp_path, monkeypatch):
    data, folder, done = f"{tmp_path}/data", f"{tmp_path}/run", []
    table(spark, texts).write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, "none of this")], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")

    def noted(name, stage, fails):
        def run(*args):
            done.append(name)
            if fails:
                raise RuntimeError("lost")
            return stage(*args)

        return name, run

    stages = pipeline.STAGES[:3]
    monkeypatch.setattr(pipeline, "STAGES", [noted(name, stage, i == 2) for i, (name, stage) in enumerate(stages)])
    try:
        pipeline.run(spark, data, folder)
    except RuntimeError:
        done.append("stopped")
    monkeypatch.setattr(pipeline, "STAGES", [noted(name, stage, False) for name, stage in stages])
    assert pipeline.run(spark, data, folder).count() == pipeline.run(spark, data).count() > 30
    names = [name for name, _ in stages]
    assert done == [*names, "stopped", names[2], *names]
