"""Tests for forest import, training and persistence, including prediction parity with the source model."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from tests.rows import make_energy_stump, make_features, create_df, make_leaf_node
from tests.support import Stopped, assert_same_rows, with_injected_failure
from trackloom.models import forest as forest_module
from trackloom.models import promotion, training, validation
from trackloom.models.forest import Forest, has_model, read_model_nodes, save_model
from trackloom.models.importing import (
    import_sklearn_forest,
    import_spark_model,
    list_leaves,
)
from trackloom.models.scoring import with_genres
from trackloom.models.training import ForestSettings, fit_genre_forest
from trackloom.models.validation import cross_validate, tune


@pytest.fixture(scope="module")
def samples(spark):
    values = np.random.default_rng(0).random((400, 3))
    rows = [
        make_features(
            energy=energy,
            tempo=tempo,
            sample_id=i,
            popularity=43,
            genre_code=int(3 * energy + noise),
        )
        for i, (energy, tempo, noise) in enumerate(values)
    ]
    return create_df(spark, "labeled_tracks", rows)


def test_value_at_threshold_goes_left_and_null_feature_yields_null_genre(spark, stump):
    rows = [
        make_features(energy=0.5),
        make_features(energy=np.nextafter(0.5, 1)),
        make_features(tempo=None),
    ]
    scored_df = with_genres(create_df(spark, "audio_features", rows), stump)
    assert [row.genre for row in scored_df.collect()] == ["classical", "metal", None]


def test_spark_model_import_preserves_probabilities(spark, samples, tmp_path):
    stages = [
        VectorAssembler(
            inputCols=["tempo", "popularity", "energy"], outputCol="features"
        ),
        RandomForestClassifier(labelCol="genre_code", numTrees=5, maxDepth=4, seed=1),
    ]
    model = Pipeline(stages=stages).fit(samples)
    model.save(str(tmp_path / "saved"))
    forest = import_spark_model(spark, str(tmp_path / "saved"), str(tmp_path / "model"))
    rows = (
        model.transform(samples)
        .select("probability", forest.votes().alias("votes"))
        .collect()
    )
    np.testing.assert_allclose(
        [row.votes for row in rows], [5 * row.probability.toArray() for row in rows]
    )

    nodes_df = read_model_nodes(spark, str(tmp_path / "model"))
    assert 2 * list_leaves(nodes_df).count() - 5 == model.stages[1].totalNumNodes


@pytest.mark.parametrize("threshold", [0.1, 0.5, float(np.float32(0.3))])
def test_sklearn_forest_import_preserves_float32_split_semantics(
    spark, tmp_path, threshold
):
    # Stub a fitted scikit-learn forest so the test does not depend on scikit-learn.
    tree = SimpleNamespace(
        node_count=3,
        children_left=np.array([1, -1, -1]),
        children_right=np.array([2, -1, -1]),
        feature=np.array([1, -2, -2]),
        threshold=np.array([threshold, -2, -2]),
        value=np.array([[[4.0, 4.0]], [[3.0, 1.0]], [[1.0, 3.0]]]),
    )
    estimator = SimpleNamespace(
        estimators_=[SimpleNamespace(tree_=tree)] * 2,
        classes_=np.array([2, 9]),
        feature_names_in_=["tempo", "energy"],
    )
    forest = import_sklearn_forest(spark, estimator, str(tmp_path))

    step = float(np.spacing(np.float32(threshold))) / 2
    boundaries = float(np.float32(threshold)) + step * np.arange(-4, 5)
    energies = [*boundaries, *np.nextafter(boundaries, 0), *np.nextafter(boundaries, 1)]
    scored_df = with_genres(
        create_df(
            spark,
            "audio_features",
            [make_features(energy=energy) for energy in energies],
        ),
        forest,
    )
    expected = [
        "country" if float(np.float32(energy)) <= threshold else "rock"
        for energy in energies
    ]
    assert [row.genre for row in scored_df.collect()] == expected


def test_training_is_independent_of_partitioning_and_row_order(samples):
    forest_settings = ForestSettings(trees=3, max_depth=3)
    shuffled_df = samples.repartition(5, "tempo").sortWithinPartitions("energy")
    assert_same_rows(
        fit_genre_forest(shuffled_df, forest_settings),
        fit_genre_forest(samples, forest_settings).collect(),
    )


def test_training_is_independent_of_core_count(samples, monkeypatch):
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 100)
    forest_settings = ForestSettings(trees=3, max_depth=3)
    multicore_nodes = fit_genre_forest(samples, forest_settings).collect()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert_same_rows(fit_genre_forest(samples, forest_settings), multicore_nodes)


def test_training_partition_count_is_capped(spark, samples, monkeypatch):
    def fake_fit(_estimator, train_df):
        partition_and_row_counts.append(
            (train_df.rdd.getNumPartitions(), train_df.count())
        )
        raise Stopped

    partition_and_row_counts = []
    single_sample_df = samples.filter("sample_id = 0").drop("sample_id")
    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    for num_rows in (20_000, 200_000, 600_000):
        with pytest.raises(Stopped):
            fit_genre_forest(
                spark.range(num_rows).toDF("sample_id").crossJoin(single_sample_df)
            )
    assert partition_and_row_counts == [(5, 20_000), (48, 200_000), (48, 600_000)]


def test_large_forests_are_fitted_sequentially_with_same_results(
    samples, workspace, monkeypatch
):
    def spy_fit(train_df, settings):
        events.append("start")
        nodes_df = fit_genre_forest(train_df, settings)
        events.append("end")
        return nodes_df

    events, param_grid = [], [(2, 2), (3, 3)]
    concurrent_trials = tune(samples, workspace.model_path, param_grid).collect()
    monkeypatch.setattr(training, "MAX_ROWS_FITTED_TOGETHER", 500)
    monkeypatch.setattr(validation, "fit_genre_forest", spy_fit)
    assert_same_rows(tune(samples, workspace.model_path, param_grid), concurrent_trials)
    assert events == ["start", "end"] * 2


def test_training_succeeds_with_single_sample(samples):
    single_sample_df = samples.filter("sample_id = 0")
    prediction, label = single_sample_df.select(
        Forest(fit_genre_forest(single_sample_df)).code(), "genre_code"
    ).first()
    assert prediction == label


def test_training_without_samples_raises(samples):
    with pytest.raises(ValueError, match="no usable rows"):
        fit_genre_forest(samples.limit(0))


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"left_id": 99}, "child is missing"),
        ({"feature": "mood"}, "unknown input"),
        ({"right_id": 1}, "cycle"),
    ],
)
def test_malformed_forest_is_rejected(spark, change, problem):
    root, *leaves = make_energy_stump()
    with pytest.raises(ValueError, match=problem):
        Forest(create_df(spark, "forest_nodes", [root | change, *leaves]))


def test_forest_too_large_to_broadcast_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(forest_module, "MAX_NODES", 3)
    with pytest.raises(ValueError, match="between 1 and 3 nodes"):
        Forest(
            create_df(
                spark,
                "forest_nodes",
                [*make_energy_stump(), make_leaf_node(4, 2, {0: 1.0}, is_root=True)],
            )
        )


def test_partially_saved_model_fails_to_load(spark, tmp_path):
    create_df(spark, "forest_nodes", make_energy_stump()).write.parquet(
        str(tmp_path / "model")
    )
    with pytest.raises(FileNotFoundError):
        Forest.load(spark, str(tmp_path / "model"))


def test_interrupted_or_invalid_save_preserves_previous_model(spark, workspace):
    previous_model_df, (root, *leaves) = (
        create_df(
            spark, "forest_nodes", [make_leaf_node(1, 1, {5: 1.0}, is_root=True)]
        ),
        make_energy_stump(),
    )
    save_model(previous_model_df, workspace.model_path)
    with pytest.raises(Exception, match="stopped in partition"):
        save_model(
            with_injected_failure(
                create_df(spark, "forest_nodes", make_energy_stump()).repartition(2)
            ),
            workspace.model_path,
        )
    with pytest.raises(ValueError, match="child is missing"):
        save_model(
            create_df(spark, "forest_nodes", [root | {"left_id": 99}, *leaves]),
            workspace.model_path,
        )
    assert_same_rows(
        read_model_nodes(spark, workspace.model_path), previous_model_df.collect()
    )

    save_model(
        create_df(spark, "forest_nodes", make_energy_stump()), workspace.model_path
    )
    assert read_model_nodes(spark, workspace.model_path).count() == 3


def test_model_is_replaced_only_after_candidate_outperforms_it(
    spark, samples, workspace, monkeypatch
):
    def raise_stopped(*_):
        raise Stopped

    forest_settings = ForestSettings(trees=3, max_depth=3)
    save_model(
        create_df(
            spark, "forest_nodes", [make_leaf_node(1, 1, {5: 1.0}, is_root=True)]
        ),
        workspace.model_path,
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(promotion, "materialize_and_measure", raise_stopped)
        promotion.promote_if_better(workspace, samples, forest_settings)

    promoted_rows = promotion.promote_if_better(
        workspace, samples, forest_settings
    ).collect()
    assert all(
        row.promoted and row.current_code == 5 and row.live_code == row.candidate_code
        for row in promoted_rows
    )
    live_model_files = read_model_nodes(spark, workspace.model_path).inputFiles()
    tied_rows = promotion.promote_if_better(
        workspace, samples, forest_settings
    ).collect()
    assert all(
        not row.promoted and row.live_code == row.current_code == row.candidate_code
        for row in tied_rows
    )
    assert (
        read_model_nodes(spark, workspace.model_path).inputFiles() == live_model_files
    )


def test_validation_without_training_data_logs_reason_and_saves_no_model(
    spark, samples, workspace, caplog
):
    single_track_df = samples.limit(5).selectExpr("* EXCEPT (id)", "'same' AS id")
    assert {row[3:] for row in cross_validate(single_track_df).collect()} == {(0, 0.1)}
    assert "no forest can be fitted" in caplog.text

    param_grid = [(20, 5), (20, 10), (50, 5), (50, 10)]
    trials_df = tune(samples.filter("sample_id < 0"), workspace.model_path)
    assert_same_rows(
        trials_df,
        [(*params, 0, 0, 0, None, params == (20, 5)) for params in param_grid],
    )
    assert "no usable rows" in caplog.text and not has_model(
        spark, workspace.model_path
    )
