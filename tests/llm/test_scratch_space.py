"""Test that operators that materialize intermediate tables leave only their result in the shared directory."""

from tests.llm.corpus import create_documents_df
from tests.rows import create_df
from tests.support import list_scratch_tables
from trackloom.llm.jaccard import jaccard_join
from trackloom.llm.mixing import plan_mix
from trackloom.llm.tables import CORPUS_TABLES
from trackloom.llm.warc import write_warc


def test_jaccard_join_retains_only_result_table(spark):
    tables_before = list_scratch_tables(spark)
    components_df = jaccard_join(
        create_documents_df(spark, ["a b c d e", "a b c d e f", "g"]),
        1,
        0.8,
        shingles_per_block=200,
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert sorted(row.component_id for row in components_df.collect()) == [0, 0, 2]


def test_plan_mix_retains_only_result_table(spark):
    tables_before = list_scratch_tables(spark)
    sizes_df = spark.range(50).selectExpr(
        "id AS doc_id", "'web' AS source", "2 AS size"
    )
    plan = plan_mix(
        sizes_df,
        create_df(spark, "source string, weight double", [("web", 1.0)]),
        budget_share=1.5,
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert plan.first().target == 150


def test_write_warc_leaves_no_scratch_tables(spark, tmp_path):
    tables_before = list_scratch_tables(spark)
    pages_df = create_df(
        spark,
        CORPUS_TABLES["pages"],
        [(page_id, None, "x" * 1000) for page_id in range(3)],
    )
    manifest = write_warc(pages_df, str(tmp_path / "archive"))
    assert list_scratch_tables(spark) == tables_before
    assert manifest.first().records == 3
