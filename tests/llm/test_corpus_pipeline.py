"""The corpus pipeline on the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.session import read_table


def test_every_stage_works_on_what_the_last_one_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = read_table(spark, folder, "documents")
    docs, counts = first, [first.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.schema == first.schema
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    records = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sorted(r.doc_id for r in records) == sorted(r.doc_id for r in docs.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r.doc_id for r in records}


def test_odd_rows_and_empty_tables(spark, data_dir, tmp_path):
    """Made-up rows beside the small tables: nulls, repeats, a very long text and a column named like an inner one."""
    small = f"{data_dir}/sf0.001"
    docs = read_table(spark, small, "documents").limit(60)
    row = docs.first().asDict()
    long = " ".join(f"Word{i}" for i in range(200_000))
    odd = [{**row, "doc_id": i, "text": t} for i, t in [(None, None), (None, row["text"]), (10**9, ""), (10**9 + 1, None), (10**9 + 2, long), (10**9 + 2, long)]]
    odd.append(dict.fromkeys(row))
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("fingerprint", F.lit("clash"))
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        for table in ("benchmark", "labels"):
            read_table(spark, small, table).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    good = corpus_pipeline.stored(corpus_pipeline.quality(spark, docs, small), "test-stage")
    ids = [r.doc_id for r in good.select("doc_id").collect()]
    assert ids.count(10**9 + 2) == 2 and ids.count(None) == 1 and not {10**9, 10**9 + 1} & set(ids)
    ids = [r.doc_id for r in corpus_pipeline.near_duplicates(spark, good, small).select("doc_id").collect()]
    assert ids.count(10**9 + 2) == ids.count(None) == 1
    found = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()}
    assert found and found <= set(ids)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
