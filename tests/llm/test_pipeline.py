import corpus_pipeline
from tradelake.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf_small)
        assert left.columns == docs.columns
        assert 0.5 * docs.count() < left.count() <= docs.count()
        assert stage(spark, docs.where("false"), sf_small).count() == 0


def test_run_packs_what_is_left(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert 0 < packed.select("doc_id").distinct().count() <= read_table(spark, sf_small, "documents").count()


def test_each_row_is_judged_by_itself(spark, sf_small):
    """The texts are made up for the test, but for the benchmark item."""
    item = read_table(spark, sf_small, "benchmark").first().text
    one, two, shared = (" ".join(f"{name}{at * at % 97}{at}" for at in range(60)) for name in ("one", "two", "shared"))

    def left(stage, rows):
        docs = spark.createDataFrame([(*row, len(row[1])) for row in rows], "doc_id long, text string, n_chars long")
        return sorted((row.doc_id or 0, row.text.strip()) for row in stage(spark, docs, sf_small).collect())

    copies = [(1, one), (1, one), (None, one), (1, two), (None, two)]
    assert left(corpus_pipeline.drop_copies, copies) == [(1, one), (1, two)]
    leaks = [(1, f"{one} {item}"), (1, two), (None, item), (None, one)]
    assert left(corpus_pipeline.drop_leaks, leaks) == [(0, one), (1, two)]
    passages = [(1, shared), (2, f"{one} {shared}"), (2, "short"), (None, f"{two} {shared}")]
    assert left(corpus_pipeline.drop_passages, passages) == [(0, two), (1, shared), (2, one), (2, "short")]
