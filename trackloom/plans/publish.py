"""Publish the results as a table and serve a preview of its first rows."""

import logging
from datetime import date
from html import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.models.importing import current_forest
from trackloom.plans.clean import clean_latest_records
from trackloom.plans.score import score_tracks
from trackloom.schemas import RESULT_SCHEMA
from trackloom.sources.catalog import replace_csv_table
from trackloom.sources.editions import SnapshotStore
from trackloom.sources.filesystem import write_text_atomically, exists, qualify_path
from trackloom.sources.tables import read_tables
from trackloom.workspace import Workspace

log = logging.getLogger(__name__)

GENRE_TABLE = "music_and_genres"

_PREVIEW_HTML_TEMPLATE = """<!doctype html>
<meta charset="utf-8">
<title>{heading}</title>
<table>
<caption>{heading}</caption>
<tr><th>ID<th>Title<th>Genre
{rows}
</table>
"""


def validate_table(
    spark: SparkSession, table: str = GENRE_TABLE, rows: int = 10
) -> None:
    """Raise if the table is unreadable or any of its first `rows` rows, ordered by id, has a null id or genre."""
    invalid_rows = [
        row
        for row in preview_table(spark, table, rows).collect()
        if row.id is None or row.genre is None
    ]
    if invalid_rows:
        raise ValueError(
            f"table {table} has incomplete rows, such as {invalid_rows[0]}"
        )


def _record_publication(
    publications: SnapshotStore, folder: str, run_date: date | None
) -> None:
    """Record `folder` as the latest publication, unless it or a later run date has already been published."""
    marker_path = f"{folder}/_published_as_{publications.root.rpartition('/')[2]}"
    if exists(publications.spark, marker_path):
        return
    published_date = (
        publications.current().manifest["run_date"] if publications.exists() else ""
    )
    candidate_date = run_date.isoformat() if run_date else published_date
    if candidate_date >= published_date:
        publications.commit(
            publications.draft(), {"results": folder, "run_date": candidate_date}
        )
    else:
        log.warning(
            "the results of %s are not published, as those of %s already are",
            candidate_date,
            published_date,
        )
    write_text_atomically(publications.spark, marker_path, "")


def publish_results(
    workspace: Workspace,
    folder: str,
    table: str = GENRE_TABLE,
    run_date: date | None = None,
) -> DataFrame:
    """Replace `table` with an external table over the CSV results in `folder`, then validate and return it.

    The table is never rolled back. If the results have an earlier run date than the current publication, or were
    published before it, the table is recreated from that publication, which also restores a missing catalog entry.
    """
    spark = workspace.spark
    publications = SnapshotStore(workspace.spark, workspace.path(f"published/{table}"))
    _record_publication(publications, qualify_path(spark, folder), run_date)
    published = replace_csv_table(
        spark, table, f"{publications.current().manifest['results']}/csv", RESULT_SCHEMA
    )
    validate_table(spark, table, rows=10)
    return published


def preview_table(
    spark: SparkSession, table: str = GENRE_TABLE, rows: int = 10
) -> DataFrame:
    """Return the first `rows` rows ordered by id, numbered from 1. Each task keeps only its local top N."""
    top_rows = spark.table(table).orderBy("id", "title", "genre").limit(rows)
    page = top_rows.agg(
        expr("sort_array(collect_list(struct(id, title, genre))) AS page")
    )
    return page.selectExpr("posexplode(page) AS (place, row)").selectExpr(
        "place + 1 AS row_no", "row.*"
    )


def render_preview_html(
    spark: SparkSession, table: str = GENRE_TABLE, rows: int = 10
) -> str:
    """Render the output of `preview_table` as a static HTML document."""
    html_rows = [
        "".join(
            f"<td>{escape(value or '')}" for value in (row.id, row.title, row.genre)
        )
        for row in sorted(preview_table(spark, table, rows).collect())
    ]
    return _PREVIEW_HTML_TEMPLATE.format(
        heading=escape(table), rows="\n".join(f"<tr>{cells}" for cells in html_rows)
    )


def publish_genre_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the catalog into the final folder, publish the results as the genre table and return the full table."""
    workspace = Workspace.at(spark, out_dir)
    titles, records = read_tables(spark, data_dir, "track_titles", "audio_features")
    score_tracks(
        workspace,
        clean_latest_records(titles, records),
        current_forest(workspace, data_dir),
    )
    return publish_results(workspace, workspace.results.current().folder)


def serve_genre_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the genre table and return the ten rows shown on the web page."""
    publish_genre_table(spark, data_dir, out_dir)
    validate_table(spark, rows=5)
    return preview_table(spark, rows=10)
