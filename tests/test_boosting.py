"""Tests for boosted trees: parity with a reference implementation and partitioning invariance."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gablecast.operators import array_sums
from gablecast.operators.boosting import (
    BoostedTrees,
    BoostingTask,
    TreeSettings,
    contributions,
    fit_forests,
    growth,
    held_out_errors,
    predictions,
    rounds,
    snapshots,
)
from gablecast.operators.boosting.edges import ValueCounts
from gablecast.operators.boosting.proposals import propose_tree
from gablecast.operators.boosting.shapes import (
    SPLIT,
    Limits,
    prune_trees,
    is_leaf,
    route_to_leaves,
)
from gablecast.operators.boosting.steps import ForestSpec
from gablecast.operators.boosting.trees import Tree
from gablecast.operators.splits import is_early_stopping_row
from tests.comparing import to_pandas_by_id

FEATURES = ["a", "b", "c", "flag"]
WIDE_FEATURES = [f"x{i}" for i in range(40)]
BASE_SETTINGS = TreeSettings(max_trees=3, max_depth=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate low-cardinality features (one bin per value) with some NaN and infinite values."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, [30, 12, 5, 2], (1200, 4))
    pdf = pd.DataFrame(values, columns=FEATURES, dtype=float)
    signal = np.sin(pdf.a / 4) * pdf.b / 4 + pdf.flag * (pdf.c > 2)
    pdf["label"] = signal + rng.normal(0, 0.2, len(pdf))
    pdf.loc[::9, ["a", "label"]] += [np.nan, 2.0]
    pdf.loc[::31, "b"] = np.inf
    return pdf.rename_axis("sale_id")


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows.reset_index())


@pytest.fixture(scope="module")
def wide_rows() -> pd.DataFrame:
    """Generate enough features to split across tree proposal tasks, informative ones last."""
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(rng.integers(0, 20, (6000, 40)) / 10, columns=WIDE_FEATURES)
    signal = (
        np.sin(3 * pdf.x39) + pdf.x30 * pdf.x21 + pdf.iloc[:, 24:29].sum(axis=1) / 3
    )
    return pdf.assign(label=signal + rng.normal(0, 0.4, len(pdf))).rename_axis(
        "sale_id"
    )


@pytest.fixture(scope="module")
def wide_table(spark, wide_rows):
    return spark.createDataFrame(pa.table(wide_rows.reset_index())).checkpoint()


@pytest.fixture
def scans(monkeypatch):
    """Record the layout and steps of every scan."""
    calls, original_scan = [], rounds._scan

    def scan_spy(table, stored, coding, layout, steps, *args):
        calls.append((layout, steps))
        return original_scan(table, stored, coding, layout, steps, *args)

    monkeypatch.setattr(rounds, "_scan", scan_spy)
    return calls


def predict(forest, rows):
    return forest.predict(
        rows[list(forest.features)].replace(np.inf, np.nan).to_numpy().T
    )


def fit_reference_boosting(rows, settings):
    """Return fitted values from standard leaf-wise boosting (highest-gain split first)."""
    inputs = rows[FEATURES].replace(np.inf, np.nan).fillna(-np.inf).to_numpy()
    y_pred = np.full(len(rows), rows.label.mean())

    def leaf_value(leaf):
        residual_sum = (rows.label.to_numpy() - y_pred)[leaf].sum()
        thresholded_sum = np.sign(residual_sum) * max(
            abs(residual_sum) - settings.l1_penalty, 0
        )
        return thresholded_sum / (leaf.sum() + settings.l2_penalty)

    def score(leaf):
        return leaf_value(leaf) ** 2 * (leaf.sum() + settings.l2_penalty)

    for _ in range(settings.max_trees):
        leaves = [(np.ones(len(rows), bool), 0)]
        while len(leaves) != settings.max_leaves:
            candidates = [
                (
                    score(leaf & above) + score(leaf & ~above) - score(leaf),
                    leaf_index,
                    above,
                )
                for leaf_index, (leaf, depth) in enumerate(leaves)
                if depth < settings.max_depth
                for values in inputs.T
                for above in values > np.unique(values)[:, None]
                if min((leaf & above).sum(), (leaf & ~above).sum())
                >= settings.min_leaf_rows
            ]
            gain, leaf_index, above = max(
                candidates, key=lambda split: split[0], default=(0, 0, 0)
            )
            if gain <= 0:
                break
            leaf, depth = leaves.pop(leaf_index)
            leaves += [(leaf & above, depth + 1), (leaf & ~above, depth + 1)]
        y_pred = y_pred + settings.learning_rate * sum(
            leaf * leaf_value(leaf) for leaf, _ in leaves
        )
    return y_pred


def test_forests_match_reference_boosting(table, rows):
    variants = [
        TreeSettings(max_trees=4),
        replace(BASE_SETTINGS, max_leaves=None),
        replace(BASE_SETTINGS, max_depth=6, max_leaves=9),
        replace(BASE_SETTINGS, l1_penalty=15.0, l2_penalty=40.0, min_leaf_rows=1),
    ]
    forests = fit_forests(
        table, [BoostingTask(FEATURES, "label", settings) for settings in variants]
    )
    for forest, settings in zip(forests, variants):
        assert np.allclose(
            predict(forest, rows), fit_reference_boosting(rows, settings), atol=1e-3
        )


def test_trees_are_invariant_to_layout_and_cache_loss(
    spark, wide_table, wide_rows, monkeypatch
):
    base = TreeSettings(
        40, max_depth=3, learning_rate=0.18, row_share=0.7, block_rows=3000
    )
    variants = [
        base,
        replace(base, max_trees=500, column_share=0.7, patience=1, min_gain=0.2),
    ]
    tasks = [BoostingTask(WIDE_FEATURES, "label", settings) for settings in variants]
    baselines = fit_forests(wide_table, tasks)
    original_scan = rounds._scan
    plans = []
    assert len(baselines[-1].trees) < 500

    def scan_with_cache_loss(table, stored, *args):
        if len(plans) == 3:
            spark.catalog.clearCache()
        result_df = original_scan(table, stored, *args)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    monkeypatch.setattr(rounds.Layout, "of", lambda *_: rounds.Layout(2, 3, 2, 4, 3000))
    monkeypatch.setattr(rounds, "ROWS_WORTH_A_CHECKPOINT", 0)
    monkeypatch.setattr(rounds, "_scan", scan_with_cache_loss)
    monkeypatch.setattr(array_sums, "COLLECTED_CELLS", 0)
    for forest, baseline in zip(
        fit_forests(wide_table.repartition(3, "x0"), tasks), baselines
    ):
        assert np.array_equal(predict(forest, wide_rows), predict(baseline, wide_rows))
    # Stored residuals are co-partitioned with their blocks, so the blocks are not reshuffled.
    assert "CoGroups" in plans[1] and "ENSURE_REQUIREMENTS" not in plans[1]


def test_forest_is_trained_once_in_parallel_with_few_scans(
    spark, wide_table, wide_rows, scans
):
    train_df = wide_table.where("sale_id % 4 > 0")
    holdout = wide_rows[::4]
    task = BoostingTask(
        WIDE_FEATURES, "label", TreeSettings(max_trees=2000, max_depth=4)
    )
    [forest] = fit_forests(train_df, [task])
    assert (
        sum(step.wanted for _, [step] in scans) == len(forest.trees) > 15 * len(scans)
    )
    assert scans[0][0].spread > min(spark.sparkContext.defaultParallelism, 7) // 2

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(growth, "MOST_COLUMN_BLOCKS", 1)
        [baseline] = fit_forests(train_df, [task])
    errors = [
        abs(predict(model, holdout) - holdout.label).mean()
        for model in (forest, baseline)
    ]
    # Either error varies by 2% from noise. Separating the two interacting features would add 30%.
    assert errors[0] < 1.06 * errors[1]


def test_leaf_values_use_all_rows_when_splits_come_from_one_block(table, rows):
    settings = replace(
        BASE_SETTINGS, max_trees=1, max_depth=5, block_rows=200, min_leaf_rows=40
    )
    [forest] = fit_forests(table, [BoostingTask(FEATURES, "label", settings)])
    leaf_stats = rows.label.groupby(predict(forest, rows)).agg(["mean", "size"])
    assert np.allclose(
        leaf_stats.index, (leaf_stats["mean"] + rows.label.mean()) / 2, atol=1e-5
    )
    assert len(leaf_stats) > 4 and leaf_stats["size"].min() >= 40


def test_prunes_splits_unsupported_by_full_dataset():
    splits = np.array([[(0, 0, 0), (1, 1, 0), (2, 2, 0), (5, 3, 0)]], SPLIT)
    # The root has gain only through its child split. The third split has equal means on both sides.
    leaf_stats = np.array([[500, -500, 0, 100, -100], [10, 10, 10, 1, 9]])
    trees = prune_trees(splits, leaf_stats, Limits(1.0, 0.0, 1e-9, 5, np.inf, 9))
    assert trees.shapes["node"].tolist() == [[0, 1, -1, -1]]
    assert trees.values[0, :5].tolist() == [0, 0, 0, 50, -50]


def test_interrupted_fit_resumes_from_snapshot(
    wide_table, wide_rows, scans, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "shared_root", lambda _: tmp_path)
    settings = TreeSettings(500, max_depth=3, learning_rate=0.18, min_gain=0.05, seed=7)
    tasks = [BoostingTask(WIDE_FEATURES, "label", settings)]
    [expected], full_fit_scans, advance = (
        fit_forests(wide_table, tasks),
        len(scans),
        rounds._advance,
    )

    def advance_until_interrupted(*args):
        if len(scans) == full_fit_scans + 5:
            raise KeyboardInterrupt
        advance(*args)

    monkeypatch.setattr(snapshots, "SECONDS_BETWEEN_SNAPSHOTS", 0)
    monkeypatch.setattr(rounds, "_advance", advance_until_interrupted)
    with pytest.raises(KeyboardInterrupt):
        fit_forests(wide_table, tasks)
    fit_forests(wide_table.where("sale_id > 0"), tasks)
    (_, [first_step_on_subset]), scans_before_resume = scans[full_fit_scans + 5], len(
        scans
    )
    assert first_step_on_subset.first == 0

    [resumed] = fit_forests(wide_table.repartition(3), tasks)
    assert np.array_equal(predict(resumed, wide_rows), predict(expected, wide_rows))
    assert len(scans) - scans_before_resume == full_fit_scans - 4


def test_early_stopping_labels_do_not_leak_before_final_phase(table, rows):
    settings = replace(BASE_SETTINGS, max_trees=24, min_gain=0)
    negated_df = table.withColumn(
        "label", F.when(is_early_stopping_row(), -1).otherwise(1) * F.col("label")
    )
    forests = [
        BoostedTrees(FEATURES, settings=settings).fit(df).forest
        for df in (table, negated_df)
    ]
    cuts_match = [
        np.array_equal(a.cuts, b.cuts)
        for a, b in zip(*(forest.trees for forest in forests))
    ]
    assert all(cuts_match[:8]) and not all(cuts_match[12:])


def test_held_out_errors_computed_during_fit_match_fitted_forests(table, rows):
    is_holdout = F.col("sale_id") % 4 == 0
    labels = {
        "fitted": F.when(~is_holdout, F.col("label")),
        "held": F.when(is_holdout, F.col("label")),
    }
    variants = [
        replace(BASE_SETTINGS, max_trees=30),
        BASE_SETTINGS,
        replace(BASE_SETTINGS, max_depth=2),
    ]
    tasks = [
        BoostingTask(FEATURES, "fitted", s, held_out_label="held") for s in variants
    ]
    labelled_df = table.withColumns(labels)
    holdout = rows[::4]
    actual = dict(
        held_out_errors(
            labelled_df, tasks, "c", lambda c, residual: c * abs(residual), at_once=2
        )
    )
    assert list(actual) == [1, 2, 0]
    for task_index, forest in enumerate(fit_forests(labelled_df, tasks)):
        expected = (holdout.c * abs(holdout.label - predict(forest, holdout))).mean()
        assert actual[task_index] == pytest.approx(expected)


def test_contributions_sum_to_prediction_and_are_zero_for_irrelevant_features(table):
    additive_df = table.withColumn("label", F.expr("c + 10 * flag"))
    forest = (
        BoostedTrees(FEATURES, settings=replace(BASE_SETTINGS, max_trees=12))
        .fit(additive_df)
        .forest
    )
    groups = {"a": "idle", "b": "idle", "c": "of_c", "flag": "of_flag"}
    contributions_col = contributions(forest, groups, ["idle", "of_c", "of_flag"])
    actual = to_pandas_by_id(
        additive_df.withColumn("credits", contributions_col).select("*", "credits.*")
    )
    assert np.allclose(
        forest.expected + actual.of_c + actual.of_flag, predict(forest, actual)
    )
    assert np.allclose(
        actual.of_flag, 10 * (actual.flag - actual.flag.mean()), atol=0.2
    )
    assert (actual.idle == 0).all()


def test_outlier_label_does_not_reduce_precision_for_other_rows(table):
    label = F.expr("if(sale_id = 5, 1e12, 200000 + 100 * c)")
    df = table.withColumns({"label": label, "flag": F.expr("int(sale_id = 5)")})
    settings = TreeSettings(max_trees=2, learning_rate=1.0, min_leaf_rows=1)
    actual = to_pandas_by_id(
        BoostedTrees(["c", "flag"], settings=settings).fit(df).transform(df)
    )
    assert np.allclose(actual.prediction, actual.label, rtol=1e-9, atol=0.01)


def test_boosting_respects_limits_stops_early_and_generalizes(table, rows):
    settings = TreeSettings(
        max_trees=500, max_depth=5, max_leaves=12, learning_rate=0.3
    )
    masked_df = table.withColumn(
        "label", F.when(F.col("sale_id") % 4 > 0, F.col("label"))
    )
    model = BoostedTrees(FEATURES, settings=settings).fit(masked_df)
    trees = model.forest.trees
    assert settings.fewest_trees < len(trees) < 500
    assert max(np.isinf(tree.cuts).sum() for tree in trees) == 12
    assert max(tree.depth for tree in trees) == 5
    holdout = to_pandas_by_id(model.transform(table))[::4]
    assert (
        (holdout.prediction - holdout.label) ** 2
    ).mean() < 0.25 * holdout.label.var()
    assert np.array_equal(holdout.prediction, predict(model.forest, rows[::4]))


def test_early_stopped_forest_fits_all_rows_and_matches_error_of_twice_the_trees(
    table, rows
):
    train_df = table.where("sale_id % 4 > 0")
    holdout = rows[::4]
    variants = [
        replace(BASE_SETTINGS, max_trees=20_000, learning_rate=rate)
        for rate in (0.005, 0.0884)
    ]
    stopped_forests = fit_forests(
        train_df, [BoostingTask(FEATURES, "label", s) for s in variants]
    )
    doubled_settings = [
        replace(f.settings, max_trees=2 * len(f.trees), patience=None)
        for f in stopped_forests
    ]
    doubled_forests = fit_forests(
        train_df, [BoostingTask(FEATURES, "label", s) for s in doubled_settings]
    )
    for stopped, doubled in zip(stopped_forests, doubled_forests):
        errors = [
            abs(predict(forest, holdout) - holdout.label).mean()
            for forest in (stopped, doubled)
        ]
        assert errors[0] < 1.02 * errors[1]
        # The mean training residual is zero only if the early-stopping rows were also fitted.
        train_pdf = rows.drop(holdout.index)
        assert abs((predict(stopped, train_pdf) - train_pdf.label).mean()) < 1e-4


def test_rare_flag_in_single_early_stopping_row_is_split_on_without_clipping(spark):
    ids_df = spark.range(20_000).toDF("sale_id")
    is_flagged = (
        F.col("sale_id") == ids_df.where(is_early_stopping_row()).first().sale_id
    )
    df = ids_df.withColumns(
        {"flag": is_flagged.cast("int"), "label": is_flagged.cast("int") * 1e9}
    )
    settings = TreeSettings(learning_rate=0.5, min_leaf_rows=1)
    forest = BoostedTrees(["flag"], settings=settings).fit(df).forest
    assert forest.predict(np.array([[0, 1]])) == pytest.approx([0, 1e9], abs=2e7)


def test_feature_subsampling_respects_column_share_with_many_columns():
    spec = ForestSpec(
        TreeSettings(column_share=0.86),
        1,
        1,
        np.arange(200),
        np.full(200, 2),
        0,
        0.0,
        1.0,
    )
    assert spec.draw_features(0, 200).sum() == 172


def test_tree_proposal_and_routing_agree_with_many_leaves_and_columns():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 4, (110, 6000), np.uint8)
    labels = rng.integers(0, 10**4, 6000)
    labels = (labels + 10**4 * bins[-5:].sum(axis=0, dtype=int)).astype(float)
    limits = Limits.of(
        TreeSettings(max_depth=12, max_leaves=None, min_leaf_rows=1), 1.0
    )
    splits, updates = propose_tree(
        bins, np.full(110, 4), labels, np.ones(6000, bool), limits
    )
    tree = Tree.of(
        splits["node"], splits["feature"], splits["cut"], np.arange(2 * len(splits) + 1)
    )
    [(_, [leaf_ids])] = route_to_leaves(splits[None], bins)
    assert np.array_equal(leaf_ids, tree.predict(bins))
    assert np.allclose(updates, pd.Series(labels).groupby(leaf_ids).transform("mean"))
    assert len(set(leaf_ids)) == is_leaf(splits[None]).sum() > 1000 and tree.depth == 12


def test_bin_edges_are_even_quantiles_regardless_of_partitioning():
    values = np.random.default_rng(1).standard_cauchy(50_000) + 51.5
    partial_counts = [
        ValueCounts.of(chunk) for chunk in np.array_split(np.sort(values), 40)
    ]
    edges = ValueCounts.of(values).cuts(100)
    assert np.array_equal(sum(partial_counts[1:], partial_counts[0]).cuts(100), edges)
    assert np.bincount(np.searchsorted(edges, values))[1:] == pytest.approx(
        [500] * 100, abs=130
    )
    assert (
        len(ValueCounts.of(np.arange(120.0).repeat(np.arange(1, 121))).cuts(127)) == 120
    )


def test_forest_scores_only_rows_in_its_fold(table, rows):
    [forest] = fit_forests(table, [BoostingTask(FEATURES, "label", BASE_SETTINGS)])
    folds_df = table.withColumn("fold", F.col("sale_id") % 2)
    fold_preds = np.stack(
        to_pandas_by_id(
            folds_df.withColumn("both", predictions([forest] * 2, [0, 1]))
        ).both
    )
    assert np.array_equal(fold_preds[::2, 0], predict(forest, rows[::2]))
    assert set(fold_preds[1::2, 0]) == set(fold_preds[::2, 1]) == {forest.base}


def test_shorter_forest_is_prefix_of_longer_forest(table, rows):
    tasks = [
        BoostingTask(FEATURES, "label", replace(BASE_SETTINGS, max_trees=n))
        for n in (4, 2)
    ]
    longer, shorter = fit_forests(table, tasks)
    [standalone] = fit_forests(table, tasks[1:])
    assert (len(longer.trees), len(shorter.trees), shorter.settings) == (
        4,
        2,
        standalone.settings,
    )
    assert np.array_equal(predict(shorter, rows), predict(standalone, rows))


def test_forest_is_unaffected_by_batching_with_stronger_models(table, rows):
    variants = [
        replace(BASE_SETTINGS, learning_rate=0.01, column_share=0.5),
        replace(BASE_SETTINGS, max_bins=4),
    ]
    tasks = [
        BoostingTask(FEATURES, "label", variants[0]),
        BoostingTask(["c", "a"], "label", BASE_SETTINGS),
    ]
    *_, batched = fit_forests(
        table, [BoostingTask(FEATURES, "label", variants[1]), *tasks[::-1]]
    )
    [standalone] = fit_forests(table, tasks[:1])
    assert np.array_equal(predict(batched, rows), predict(standalone, rows))


@pytest.mark.parametrize("count", [0, 1, 30])
def test_predicts_constant_label_from_small_training_set(table, count):
    train_df = table.limit(count).withColumn("label", F.lit(2.5))
    predicted = to_pandas_by_id(
        BoostedTrees(FEATURES).fit(train_df).transform(table)
    ).prediction
    assert set(predicted) == {2.5 if count else 0.0}


@pytest.mark.parametrize(
    "wrong", [{"max_leaves": 1}, {"row_share": 0}, {"l1_penalty": np.nan}]
)
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TreeSettings(**wrong)
