"""The jobs and the pipeline, on realistic, odd and empty tables."""

import math
import zlib
from collections import Counter
from functools import partial

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_jaccard import brute_force_jaccard_join
from tests.support import assert_same_rows, get_shared_data_dir
from trackloom.llm import jobs, sql
from trackloom.llm.tables import CORPUS_TABLES, read_corpus
from trackloom.session import run_concurrently
from trackloom.sources.scratch import materialize


def get_job_row_counts(spark, data_dir: str) -> dict[str, int]:
    def count(job) -> int:
        return len(job(spark, data_dir).collect())

    every = [corpus_pipeline.run, *jobs.JOBS]
    return dict(
        zip(
            [job.__name__ for job in every],
            run_concurrently(spark, *[partial(count, job) for job in every]),
        )
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repetition_verdicts, sql.REPETITION_MEASURES_SQL),
        (jobs.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL),
        (jobs.source_mix, sql.MIX_TARGETS_SQL),
        (jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.archive_pages, sql.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_matches_sql(spark, job, statement):
    data_dir = get_shared_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        result = job(spark, data_dir)
        assert result.columns[: len(columns)] == columns
        assert_same_rows(result.select(columns), cursor.fetchall())


def test_empty_tables_give_empty_results(spark, tmp_path):
    assert set(get_job_row_counts(spark, write_corpus(spark, tmp_path)).values()) == {0}


def test_nulls_in_every_column_lose_no_row(spark, tmp_path):
    vectors = [[1.0, 2.0], None, [None, 1.0], [math.nan, 1.0], [], [3e38, -3e38]]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=list(enumerate(EDGE_CASE_TEXTS)),
        labels=[(0, None, None), (1, 0, 1), (3, 1, 0), (4, 0, 1), (99, 1, 1)],
        embeddings=list(enumerate(vectors)),
        pages=[(at, None, text) for at, text in enumerate(EDGE_CASE_TEXTS)],
    )
    counts = get_job_row_counts(spark, data_dir)
    assert counts.pop("nearest_embeddings") == 2
    assert min(counts.pop("run"), counts.pop("packed_pieces")) > len(EDGE_CASE_TEXTS)
    assert set(counts.values()) == {len(EDGE_CASE_TEXTS)}


@pytest.mark.parametrize(
    "job, label, fold, folds",
    [(jobs.quality_scores, "quality", 2, 4), (jobs.toxicity_scores, "toxic", 1, 3)],
)
def test_classifiers_are_right_on_held_out_labels_that_they_never_see(
    spark, tmp_path, job, label, fold, folds
):
    data_dir = get_shared_data_dir("sf0.01")
    labels = read_corpus(spark, data_dir, "labels")
    rows = collect_by_id(job(spark, data_dir))
    truth = collect_by_id(labels)
    assert all(
        row.held_out == (zlib.crc32(str(at).encode()) % folds == fold)
        for at, row in rows.items()
    )
    right = [
        rows[at].predicted == truth[at][label] for at in truth if rows[at].held_out
    ]
    assert sum(right) >= 0.95 * len(right)

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    labels.filter(f"crc32(string(doc_id)) % {folds} != {fold}").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(job(spark, str(tmp_path)), rows.values())


def test_every_stage_takes_effect_on_all_that_the_one_before_kept(spark):
    data_dir = get_shared_data_dir("sf0.01")
    docs = with_conflicting_columns(read_corpus(spark, data_dir))
    columns, results = docs.dtypes, [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    given, decent, distinct, private, mixed, packed = results

    toxic = {
        at
        for at, row in collect_by_id(read_corpus(spark, data_dir, "labels")).items()
        if row.toxic
    }
    decent.sort(key=lambda row: row.doc_id)
    assert len(decent) > 0.8 * len(given) and sum(
        row.doc_id in toxic for row in decent
    ) < 0.1 * len(toxic)

    groups = brute_force_jaccard_join([row.text for row in decent], 5, 0.8)
    assert sorted(row.doc_id for row in distinct) == [
        decent[at].doc_id for at, _, first, _ in groups if at == first
    ]

    before, after = (
        {row.doc_id: row.text for row in rows} for rows in (distinct, private)
    )
    assert before.keys() == after.keys() and all(
        row.n_chars == len(row.text) for row in private
    )
    assert all(after[at] != text for at, text in before.items() if ") 555-" in text)

    copies = Counter(row.doc_id for row in mixed)
    assert set(copies.values()) == {1, 2} and all(
        row.text == after[row.doc_id] for row in mixed
    )
    assert sum(row.n_chars for row in mixed) == pytest.approx(
        1.5 * sum(row.n_chars for row in private), rel=0.03
    )
    assert Counter(row.doc_id for row in packed if row.start == 0) == copies
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in packed)
