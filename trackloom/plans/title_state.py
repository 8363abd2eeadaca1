"""Maintain the title state: one title per track ever crawled. Titles are upserted and ids are never deleted."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.ranking import latest_by
from trackloom.records.keyed import parse_title_records
from trackloom.records.playlists import ITEM_ORDER, extract_track_occurrences
from trackloom.records.rejects import get_file_rejects
from trackloom.records.titles import upsert_titles
from trackloom.session import run_concurrently
from trackloom.sources.keyed_files import read_keyed_files, write_keyed_files
from trackloom.sources.tables import read_table
from trackloom.workspace import Workspace

_STATE_COLUMNS = ("id", "title", "added_on", "titled_on")


def read_title_state(workspace: Workspace, seed: DataFrame | None = None) -> DataFrame:
    """Read the stored state. Before the first run, fall back to `seed` (ids and titles) or an empty state."""
    if seed is None or workspace.title_state.exists():
        return workspace.title_state.read()
    return seed.selectExpr(
        "id", "title", "date(NULL) AS added_on", "date(NULL) AS titled_on"
    )


def extract_crawled_titles(
    pages: DataFrame, playlist_order: str | None = None, per_day: bool = False
) -> DataFrame:
    """Build an upsert batch with each track's latest title and the dates of its first and latest occurrences.

    Within a day, occurrences are ordered by the `playlist_order` column, if given, and then by crawl time.
    With `per_day`, the result contains one batch per `titled_on` date.
    """
    order_by = [playlist_order, *ITEM_ORDER] if playlist_order else ITEM_ORDER
    dated = extract_track_occurrences(pages).selectExpr(
        "id", "title", "date(crawled_at) AS titled_on", *order_by
    )
    if per_day:
        daily_titles = latest_by(dated, ["id", "titled_on"], order_by)
        return daily_titles.selectExpr(
            "id", "title", "titled_on AS added_on", "titled_on"
        )
    return latest_by(
        dated, ["id"], ["titled_on", *order_by], added_on="min(titled_on)"
    ).selectExpr(*_STATE_COLUMNS)


def update_title_state(
    workspace: Workspace,
    batch: DataFrame,
    seed: DataFrame | None = None,
    after: Future | None = None,
) -> DataFrame:
    """Upsert `batch` into the stored state once `after` has succeeded, and read back the new state."""
    merged = upsert_titles(read_title_state(workspace, seed), batch)
    workspace.title_state.replace(merged.selectExpr(*_STATE_COLUMNS), after=after)
    return workspace.title_state.read()


def append_to_title_state(
    workspace: Workspace,
    batch: DataFrame,
    seed: DataFrame | None = None,
    after: Future | None = None,
) -> None:
    """Append `batch` as a merge-on-read delta, or fall back to `update_title_state` if no state exists yet."""
    if workspace.title_state.exists():
        workspace.title_state.add(batch.selectExpr(*_STATE_COLUMNS), after=after)
    else:
        update_title_state(workspace, batch, seed, after)


def extract_archived_titles(title_files: DataFrame) -> DataFrame:
    """Return each track's latest title, first and last run dates and file count from archived keyed title files."""
    titles = latest_by(
        parse_title_records(title_files.select("run_date", "file_id", "body")),
        keys=["id"],
        order=["run_date", "file_id"],
        first_run_date="min(run_date)",
        files="count(*)",
    )
    return titles.selectExpr(
        "id", "title", "first_run_date", "run_date AS last_run_date", "files"
    )


def title_state_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the titles from all crawled playlists into the state and return the outcome for each track."""
    workspace = Workspace.at(spark, out_dir)
    state = read_title_state(
        workspace, read_table(spark, data_dir, "track_titles", missing_ok=True)
    )
    batch = extract_crawled_titles(read_table(spark, data_dir, "playlist_pages"))
    changes = workspace.store(upsert_titles(state, batch), "audit/title_changes")
    workspace.title_state.replace(changes.selectExpr(*_STATE_COLUMNS))
    return changes.selectExpr("id", "old_title", "title AS new_title", "outcome")


def rebuild_title_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the title state from the keyed title files of all runs, quarantining malformed files."""
    workspace = Workspace.at(spark, out_dir)
    files = read_table(spark, data_dir, "title_files")
    rebuilt, _ = run_concurrently(
        spark,
        lambda: workspace.store(extract_archived_titles(files), "audit/rebuilt_titles"),
        lambda: workspace.quarantine(get_file_rejects(files, "title_files"), "rebuild"),
    )
    state = rebuilt.selectExpr(
        "id", "title", "first_run_date AS added_on", "last_run_date AS titled_on"
    )
    workspace.title_state.replace(state)
    return rebuilt


def export_keyed_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the title state as keyed JSON files for the crawlers and read back each id, title and file name."""
    workspace = Workspace.at(spark, out_dir)
    seed = read_table(
        spark, data_dir, "track_titles", missing_ok=workspace.title_state.exists()
    )
    titles = read_title_state(workspace, seed)
    path = workspace.path("keyed/titles")
    write_keyed_files(titles, "id", "title", path, entries=titles.count())
    return parse_title_records(read_keyed_files(spark, path)).select(
        "id", "title", "file_name"
    )
