"""Quality tests for ML and approximate jobs, based on holdout accuracy, recall or error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.rows import (
    append_input_tables,
    make_features,
    create_df,
    make_feature_record,
)
from tests.support import assert_same_rows, run_sql, get_shared_data_dir
from trackloom.discovery.sound import similar_tracks, sound_clusters
from trackloom.discovery.suggestions import suggest_playlist_tracks, suggest_tracks
from trackloom.functions.genres import GENRES
from trackloom.models.forest import Forest, read_model_manifest, read_model_nodes
from trackloom.models.inputs import GENRE_INPUTS, filter_valid_samples
from trackloom.models.popularity import predict_popularity
from trackloom.models.promotion import promote_genre_model
from trackloom.models.sql import VALID_SAMPLES, scored_tracks_sql
from trackloom.models.training import ForestSettings, fit_genre_forest
from trackloom.models.validation import (
    cross_validate_genre_forest,
    tune_genre_forest,
    split_holdout,
)
from trackloom.operators import neighbors
from trackloom.plans.score import train_and_predict_genres
from trackloom.plans.sql import GENRE_TABLE_SQL
from trackloom.records.features import get_complete_tracks
from trackloom.records.sql import COMPLETE_TRACKS, CURRENT_MEMBERS, LATEST_RECORDS
from trackloom.reports.estimates import (
    approx_distinct_tracks,
    approx_feature_quantiles,
    approx_frequent_tracks,
)
from trackloom.reports.sql import EXACT_DISTINCT_TRACKS_SQL, EXACT_OCCURRENCE_COUNTS_SQL
from trackloom.schemas import FEATURES, CONTINUOUS_FEATURES
from trackloom.sources.tables import read_table


@pytest.fixture
def realistic_data() -> str:
    return get_shared_data_dir("sf0.01")


@pytest.fixture
def large_data() -> str:
    return get_shared_data_dir("sf0.1")


@pytest.fixture(params=["large", "odd", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def compute_expected_points(data_dir: str) -> pd.DataFrame:
    values = (
        run_sql_to_pandas(data_dir, COMPLETE_TRACKS)
        .set_index("id")[list(CONTINUOUS_FEATURES)]
        .astype(float)
    )
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0)


def test_approx_distinct_tracks_is_within_five_percent(spark, any_data):
    estimates = (
        approx_distinct_tracks(spark, any_data)
        .toPandas()
        .set_index("crawl_day")
        .sort_index()
    )
    exact_counts = (
        run_sql_to_pandas(any_data, EXACT_DISTINCT_TRACKS_SQL)
        .set_index("crawl_day")
        .sort_index()
    )
    assert list(estimates.index) == list(exact_counts.index)
    tolerance = np.maximum(0.05 * exact_counts, 2 * (exact_counts > 0))
    assert (abs(estimates - exact_counts) <= tolerance).all(axis=None)


def test_approx_quantiles_are_within_rank_error_bound(spark, any_data):
    tracks = run_sql_to_pandas(any_data, LATEST_RECORDS)
    quantiles = approx_feature_quantiles(spark, any_data).collect()
    assert len({row[:2] for row in quantiles}) == len(quantiles) == len(FEATURES) * 7
    for feature, pct, value in quantiles:
        values = np.sort(tracks[feature].dropna().to_numpy(float))
        if len(values) == 0:
            assert value is None
        else:
            ranks = np.flatnonzero(values == value) + 1
            assert abs(ranks - len(values) * pct / 100).min() <= 0.005 * len(values) + 1


def test_all_frequent_tracks_are_reported_within_count_error_bound(spark, any_data):
    exact_counts = dict(run_sql(any_data, EXACT_OCCURRENCE_COUNTS_SQL)[1])
    total = sum(exact_counts.values())
    estimates = dict(approx_frequent_tracks(spark, any_data).collect())
    assert {
        track for track, count in exact_counts.items() if count > 0.001 * total
    } <= set(estimates)
    for track, estimate in estimates.items():
        assert (
            exact_counts[track] >= 0.0005 * total >= abs(estimate - exact_counts[track])
        )


def assert_neighbor_recall(spark, data_dir: str) -> None:
    points = compute_expected_points(data_dir)
    actual = (
        similar_tracks(spark, data_dir).toPandas().sort_values(["id", "neighbor_rank"])
    )
    k = max(0, min(5, len(points) - 1))
    assert actual.neighbor_rank.tolist() == list(range(1, k + 1)) * len(points)
    if actual.empty:
        return
    assert (
        not actual.duplicated(["id", "neighbor_id"]).any()
        and (actual.id != actual.neighbor_id).all()
    )
    assert (actual.groupby("id").distance.diff().dropna() >= 0).all()
    deltas = (
        points.loc[actual.id].to_numpy() - points.loc[actual.neighbor_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(deltas, axis=1), rtol=1e-9, atol=1e-12
    )

    matrix = points.to_numpy()
    queries = points.sample(min(len(points), 2_000), random_state=0)
    kth_distances = queries.apply(
        lambda point: np.sort(np.linalg.norm(matrix - point.to_numpy(), axis=1))[k],
        axis=1,
    )
    query_neighbors = actual[actual.id.isin(kth_distances.index)]
    assert (
        query_neighbors.distance <= query_neighbors.id.map(kth_distances) * (1 + 1e-6)
    ).mean() >= 0.9


def test_similar_tracks_recall_is_at_least_ninety_percent(spark, any_data):
    assert_neighbor_recall(spark, any_data)


@pytest.mark.parametrize("tracks", [1, 3])
def test_all_tracks_are_neighbors_in_tiny_catalog(spark, tmp_path, tracks):
    records = [
        make_feature_record(i, f"t{i}", energy=float(i // 2)) for i in range(tracks)
    ]
    assert_neighbor_recall(spark, append_input_tables(tmp_path, audio_features=records))


def test_neighbor_recall_with_duplicate_points_and_extreme_outlier(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(12_000, len(CONTINUOUS_FEATURES)))
    values[:4_000], values[-1] = 0.25, 1e6
    records = [
        make_feature_record(i, f"t{i}", **dict(zip(CONTINUOUS_FEATURES, row)))
        for i, row in enumerate(values)
    ]
    assert_neighbor_recall(spark, append_input_tables(tmp_path, audio_features=records))


def test_neighbor_search_widens_windows_until_full_recall(spark, monkeypatch):
    for name, value in {
        "FIRST_REACH": 8,
        "WAVES_PER_DOUBLING": 1,
        "CURVES_PER_WAVE": 1,
    }.items():
        monkeypatch.setattr(neighbors, name, value)
    values = np.random.default_rng(0).normal(size=(400, 30))
    points_df = create_df(
        spark,
        "id string, point array<double>",
        [(str(i), list(row)) for i, row in enumerate(values)],
    )
    actual_df = neighbors.nearest_neighbors(points_df, count=1, recall=1.0).select(
        "id", "neighbor_id"
    )
    nearest_ids = np.linalg.norm(values[:, None] - values, axis=2).argsort(axis=1)[:, 1]
    assert_same_rows(
        actual_df,
        [(str(i), str(neighbor_id)) for i, neighbor_id in enumerate(nearest_ids)],
    )


def test_clusters_are_compact_and_report_distance_to_centroid(spark, any_data):
    points = compute_expected_points(any_data)
    clusters = sound_clusters(spark, any_data).toPandas().set_index("id")
    assert sorted(clusters.index) == sorted(points.index)
    if points.empty:
        return
    clusters = clusters.loc[points.index]
    centroids = points.groupby(clusters.cluster_no).mean()
    assigned_distances = np.linalg.norm(
        points.to_numpy() - centroids.loc[clusters.cluster_no].to_numpy(), axis=1
    )
    np.testing.assert_allclose(clusters.distance, assigned_distances, atol=1e-9)
    if len(points) >= 1_000:
        distance_matrix = np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert list(centroids.index) == list(range(10))
        assert (assigned_distances <= distance_matrix.min(axis=1) + 1e-9).mean() >= 0.95
        assert (assigned_distances**2).sum() <= 0.65 * (points.to_numpy() ** 2).sum()


def test_fewer_tracks_than_clusters_yields_singleton_clusters(spark, tmp_path):
    records = [make_feature_record(i, f"t{i}", energy=float(i)) for i in range(3)]
    clusters = sound_clusters(
        spark, append_input_tables(tmp_path, audio_features=records)
    ).collect()
    assert sorted(row[1:] for row in clusters) == [(0, 0), (1, 0), (2, 0)]


def test_no_empty_clusters_with_outliers_of_varying_magnitude(spark, tmp_path):
    tempos = [*np.random.default_rng(0).normal(size=1_000), 1e4, 1e7, 1e10]
    records = [
        make_feature_record(i, f"t{i}", tempo=tempo) for i, tempo in enumerate(tempos)
    ]
    clusters = sound_clusters(
        spark, append_input_tables(tmp_path, audio_features=records)
    ).collect()
    assert {row.cluster_no for row in clusters} == set(range(10))


def test_trained_forest_classifies_most_labeled_tracks_correctly(
    spark, realistic_data, workspace
):
    genres = train_and_predict_genres(spark, realistic_data, workspace.root).toPandas()
    expected = run_sql_to_pandas(realistic_data, GENRE_TABLE_SQL)
    assert dict(zip(genres.id, genres.title)) == dict(zip(expected.id, expected.title))
    assert len(genres) == len(expected) and set(genres.genre) <= set(GENRES)

    valid_samples = run_sql_to_pandas(realistic_data, VALID_SAMPLES)
    matched = valid_samples.merge(genres, on="id")
    assert (
        len(matched) >= 200
        and (matched.genre == matched.genre_code.map(dict(enumerate(GENRES)))).mean()
        >= 0.5
    )
    labeled_df = read_table(spark, realistic_data, "labeled_tracks")
    assert len(valid_samples) + workspace.rejects("train").count() == labeled_df.count()


def test_cross_validation_returns_out_of_fold_prediction_for_every_row(
    spark, realistic_data
):
    valid_samples = run_sql_to_pandas(realistic_data, VALID_SAMPLES)
    predictions = cross_validate_genre_forest(spark, realistic_data).toPandas()
    matched = valid_samples.merge(predictions, on=["sample_id", "genre_code"])
    assert len(matched) == len(valid_samples) == len(predictions)
    assert matched.groupby("id").fold.nunique().max() == 1
    assert (
        matched.fold.value_counts(normalize=True)
        .reindex(range(5))
        .between(0.19, 0.21)
        .all()
    )
    assert matched.probability.between(0.1, 1).all()
    assert (matched.predicted_code == matched.genre_code).mean() >= 0.6


def test_cross_validation_does_not_leak_labels_across_folds(spark, tmp_path):
    rng = np.random.default_rng(0)
    tracks = [
        make_features(energy=rng.random(), tempo=rng.random(), valence=rng.random())
        | {"id": f"t{i}", "popularity": 43, "genre_code": int(rng.integers(2))}
        for i in range(150)
    ]
    samples = [track | {"sample_id": i} for i, track in enumerate(tracks * 6)]
    predictions = cross_validate_genre_forest(
        spark, append_input_tables(tmp_path, labeled_tracks=samples)
    ).toPandas()
    assert (predictions.predicted_code == predictions.genre_code).mean() < 0.65


def test_tuning_saves_the_most_accurate_forest(spark, realistic_data, workspace):
    trials = tune_genre_forest(spark, realistic_data, workspace.root).collect()
    assert {(trial.trees, trial.max_depth) for trial in trials} == {
        (20, 5),
        (20, 10),
        (50, 5),
        (50, 10),
    }
    best = min(
        trials, key=lambda trial: (-trial.accuracy, trial.trees, trial.max_depth)
    )
    assert [trial for trial in trials if trial.chosen] == [best]
    assert best.usable_rows == len(run_sql_to_pandas(realistic_data, VALID_SAMPLES))
    assert 0.15 <= best.held_out_rows / best.usable_rows <= 0.25
    assert best.accuracy == best.correct / best.held_out_rows >= 0.6

    manifest = read_model_manifest(spark, workspace.model_path)
    assert (manifest["inputs"], manifest["settings"]["max_depth"]) == (
        list(GENRE_INPUTS),
        best.max_depth,
    )
    assert Forest.load(spark, workspace.model_path).tree_count == best.trees

    split_df, _ = split_holdout(
        filter_valid_samples(read_table(spark, realistic_data, "labeled_tracks"))
    )
    train_df = split_df.where("NOT held_out")
    holdout_df = split_df.where("held_out")
    refitted_df = fit_genre_forest(train_df, ForestSettings(**manifest["settings"]))
    assert_same_rows(
        read_model_nodes(spark, workspace.model_path), refitted_df.collect()
    )
    smallest_forest = Forest(fit_genre_forest(train_df, ForestSettings(20, 5)))
    assert (
        min(trials).correct
        == holdout_df.where(smallest_forest.code() == holdout_df.genre_code).count()
    )


@pytest.mark.parametrize("tables", ["realistic", "odd", "empty"])
def test_candidate_is_promoted_iff_holdout_accuracy_improves(request, spark, tables):
    data_dir = request.getfixturevalue(f"{tables}_data")
    actual = promote_genre_model(spark, data_dir).toPandas()
    pretrained = run_sql_to_pandas(
        data_dir,
        scored_tracks_sql(
            f"SELECT * EXCLUDE (popularity) FROM ({VALID_SAMPLES})", "sample_id"
        ),
    )
    assert sorted(zip(actual.sample_id, actual.current_code)) == sorted(
        zip(pretrained.sample_id, pretrained.code)
    )
    if actual.empty:
        return
    assert (
        actual.merge(pretrained, on="sample_id").groupby("id").held_out.nunique().max()
        == 1
    )
    holdout = actual[actual.held_out]
    num_correct = {
        model: (holdout[f"{model}_code"] == holdout.genre_code).sum()
        for model in ("current", "candidate")
    }
    assert (
        actual.promoted == (num_correct["candidate"] > num_correct["current"])
    ).all()
    assert (
        actual.live_code
        == actual.candidate_code.where(actual.promoted, actual.current_code)
    ).all()
    if len(actual) >= 1_000:
        assert (
            0.15 <= actual.held_out.mean() <= 0.25
            and num_correct["candidate"] >= len(holdout) / 2
        )


def test_predicted_popularity_beats_constant_baseline(spark, realistic_data):
    predictions = predict_popularity(spark, realistic_data).toPandas()
    assert sorted(predictions.id) == sorted(
        run_sql_to_pandas(realistic_data, COMPLETE_TRACKS).id
    )
    assert predictions.popularity.between(0, 100).all()
    matched = run_sql_to_pandas(realistic_data, VALID_SAMPLES).merge(
        predictions, on="id", suffixes=("", "_estimate")
    )
    assert len(matched) >= 200
    assert np.linalg.norm(
        matched.popularity - matched.popularity_estimate
    ) <= 0.85 * np.linalg.norm(matched.popularity - 43)


def test_suggestions_beat_popularity_baseline_on_holdout(spark, large_data):
    members = run_sql_to_pandas(large_data, CURRENT_MEMBERS).sort_values(
        ["playlist_id", "id"]
    )
    holdout = members.sample(frac=0.15, random_state=0)
    train_members = members.drop(holdout.index)
    tracks_df = get_complete_tracks(read_table(spark, large_data, "audio_features"))
    train_df = create_df(
        spark, "playlist_id string, id string", train_members.to_numpy().tolist()
    )
    suggestions = suggest_tracks(train_df, tracks_df).toPandas()
    assert suggestions.merge(train_members).empty
    assert (
        suggestions.groupby("playlist_id")
        .size()
        .reindex(train_members.playlist_id.unique())
        .eq(10)
        .all()
    )

    top_tracks = list(train_members.id.value_counts().index[:500])
    tracks_by_playlist = train_members.groupby("playlist_id").id.agg(set)
    baseline_hits = sum(
        track
        in [
            candidate
            for candidate in top_tracks
            if candidate not in tracks_by_playlist.get(playlist, ())
        ][:10]
        for playlist, track in holdout.to_numpy()
    )
    assert len(suggestions.merge(holdout)) > 2.5 * baseline_hits


def test_playlist_containing_all_popular_tracks_still_gets_ten_suggestions(spark):
    members = [("all hits", f"hit{i}") for i in range(40)]
    members += [
        (f"p{i}", f"{kind}{i}") for i in range(40) for kind in ("hit", "rare", "rarer")
    ]
    empty_features_df = create_df(spark, "audio_features", [])
    suggestions_df = suggest_tracks(
        create_df(spark, "playlist_id string, id string", members), empty_features_df
    )
    assert_same_rows(
        suggestions_df.groupBy("playlist_id").count(),
        {(playlist, 10) for playlist, _ in members},
    )


def test_suggestions_handle_edge_case_and_empty_tables(
    spark, odd_data, empty_data, caplog
):
    suggestions = suggest_playlist_tracks(spark, odd_data).toPandas()
    assert not suggestions.empty and suggestions.notna().all(axis=None)
    assert suggestions.merge(run_sql_to_pandas(odd_data, CURRENT_MEMBERS)).empty
    assert suggest_playlist_tracks(spark, empty_data).isEmpty()
    assert "all signals weigh the same" in caplog.text
