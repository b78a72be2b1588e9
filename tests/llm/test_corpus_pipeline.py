"""The corpus pipeline, stage by stage and as a whole, on small tables with odd rows."""

import corpus_pipeline
import pytest
from texts import prose

PASSAGE = prose(500, 30)
KEY = "Zx8Qw3Lr7Tn5Vb2Km9Hd4"  # made up for the test


@pytest.fixture
def folder(spark, documents, tmp_path):
    """60 good texts, 30 poor ones, three near copies, a benchmark passage and a credential."""
    long = prose(600, 8000).split()
    texts = [prose(i, 80) for i in range(60)] + [prose(i, 80).replace(" ", "$$$ ") for i in range(60, 90)]
    texts += [" ".join([*long[:k], "changed", *long[k + 1:]]) for k in (10, 4000, 7990)]
    texts += [f"{prose(700, 60)} {PASSAGE} {prose(701, 60)}", f"{prose(702, 60)} {KEY} {prose(703, 60)}"]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(0, 90, 2)] + [(None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, PASSAGE), (2, None), (None, "")]
    spark.createDataFrame(items, "item_id INT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "w", "row"]
        left.append([r.doc_id for r in docs.collect()])
    ranked, single, clean, redacted = left
    assert set(range(60)) | {90, 91, 92, 93, 94} <= set(ranked) and not set(range(60, 90)) & set(ranked)
    assert len(single) == len(set(single)) and set(range(60)) <= set(single)
    assert {90, 91, 92} & set(single) == {90}
    assert set(single) - set(clean) == {93} and sorted(clean) == sorted(redacted)
    row = docs.filter("doc_id = 94").first()
    assert KEY not in row.text and "[secret]" in row.text and row.n_chars == len(row.text)
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(redacted) and len(mixed) > 20


def test_rows_without_or_with_equal_ids_are_decontaminated_one_by_one(spark, documents, folder):
    docs = documents([PASSAGE, prose(1, 50)], odd=False).selectExpr("text", "explode(array(NULL, 7L)) AS doc_id")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, folder).collect()
    assert [r.text for r in kept] == [prose(1, 50)] * 2


def test_empty_tables_stay_empty(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_mixing_keeps_columns_named_like_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", "1 AS draw", "2 AS steps", "3 AS name", "4 AS doc", "5 AS order", "6 AS `a.b`")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "copy"]
    assert {tuple(r)[-7:-1] for r in mixed.collect()} == {(1, 2, 3, 4, 5, 6)}
