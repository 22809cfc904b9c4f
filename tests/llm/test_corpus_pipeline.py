"""The corpus pipeline, stage by stage, on tables with enough labels to learn from."""

import corpus_pipeline
from pyspark.sql import functions as F

from binsight.llm import simhash, source_mix
from binsight.llm.shared import stored


def test_every_stage_takes_effect_and_keeps_the_rest(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    stages, docs, after = dict(corpus_pipeline.STAGES), documents, {}
    for name in list(stages)[:-1]:
        docs = after[name] = stored(stages[name](spark, docs, tables), "stage-test")
        assert docs.columns == documents.columns
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in after.items()}

    toxic = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").collect()}
    clean = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 0").collect()}
    present = {r.doc_id for r in documents.select("doc_id").collect()}
    assert len(clean & present - ids["toxicity"]) <= 0.05 * len(clean) and ids["toxicity"] <= present
    assert len(toxic & ids["toxicity"]) < 0.5 * len(toxic & present)

    lines = after["line dedup"].select(F.explode(F.split("text", "\n")).alias("line")).where("length(trim(line)) > 10")
    assert lines.groupBy("line").count().where("count > 1").count() == 0
    assert simhash.simhash_groups(after["near duplicates"]).where("doc_id <> component_id").count() == 0
    taken = {r.doc_id: int(r["taken"] / r["size"] + 0.5) if r["size"] else 1 for r in source_mix.words_taken(after["near duplicates"]).collect()}
    copies = {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()}
    assert copies == {doc: n for doc, n in taken.items() if n}

    packed = stages["packing"](spark, docs, tables)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(s.length == s.end <= 2048 for s in sequences)
    assert packed.where("octet_length(ids) <> 4 * length").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids["source mix"]
    assert corpus_pipeline.run(spark, tables).count() == packed.count()
