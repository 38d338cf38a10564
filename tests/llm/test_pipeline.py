"""The stages in a row over stored documents."""

import corpus_pipeline


def test_stages_keep_columns_and_only_shrink(spark, sf001):
    docs = before = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == before.columns
        after = spark.createDataFrame(after.collect(), before.schema)
        assert 0 < after.count() <= docs.count()
        docs = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    assert {p.doc_id for p in pieces} == {d.doc_id for d in docs.collect()}
    assert len(pieces) == corpus_pipeline.run(spark, sf001).count()


def test_stages_on_odd_rows_and_on_none(spark, sf001):
    """Null, empty and repeated rows, and columns named like those that operators add."""
    schema = "doc_id long, text string, kept int, score string, node int, length int"
    known = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(3).collect()]
    rows = [(1, None), (2, ""), (None, known[0]), (4, known[1]), (4, known[1]), (5, known[2] * 20)]
    docs = spark.createDataFrame([(*r, 1, "a", 2, 3) for r in rows], schema)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, table, sf001)
            assert after.columns == docs.columns
            kept = after.collect()
            assert {r.doc_id for r in kept} <= {r.doc_id for r in table.collect()}
            if name in ("repeated strings", "secrets"):
                assert len(kept) == table.count()
        pieces = corpus_pipeline.STAGES[-1][1](spark, table, sf001)
        assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in table.collect()}
