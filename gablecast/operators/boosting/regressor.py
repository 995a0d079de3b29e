"""A ``pyspark.ml`` estimator for boosted trees, and column expressions for scoring forests."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.operators.boosting.scoring import Explainer, Scorer
from gablecast.operators.boosting.training import BoostingTask, fit_forests
from gablecast.operators.boosting.trees import Forest, TreeSettings
from gablecast.operators.matrices import Bundles, Feature, FeatureMatrix, bundle
from gablecast.operators.stages import Fitted, Learner


def predictions(
    forests: Sequence[Forest],
    folds: Sequence[int | None] | None = None,
    bundles: Bundles | None = None,
) -> Column:
    """Return an array column with one prediction per forest.

    Only the columns and ``bundles`` in use are sent from the JVM to Python. If ``folds`` is given
    (one per forest), each forest scores only the rows with a matching ``fold`` and returns its base
    value for the rest.
    """
    features = list(
        dict.fromkeys(name for forest in forests for name in forest.features)
    )
    base_values = [forest.base for forest in forests]
    if not (features and any(forest.trees for forest in forests)):
        return F.lit(base_values)
    inputs = FeatureMatrix([*features, "fold"] if folds else features, bundles)
    indices = {feature: index for index, feature in enumerate(features)}
    indexed = [
        replace(f, features=[indices[feature] for feature in f.features])
        for f in forests
    ]
    scorer = Scorer(indexed, len(features), folds)

    @F.arrow_udf("array<double>")
    def boosted_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for scores in scorer.predict(
            inputs.each(inputs.read(arrays)) for arrays in batches
        ):
            offsets = np.arange(0, scores.size + 1, len(base_values), dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, scores.ravel())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return boosted_trees.asNondeterministic()(bundle(*inputs.parts))


def contributions(
    forest: Forest,
    group_by_feature: Mapping[Feature, str],
    group_names: Sequence[str],
    bundles: Bundles | None = None,
) -> Column:
    """Return a struct column with each feature group's contribution to the prediction.

    Each split on a row's decision path changes the expected value, and that change is attributed to
    the split feature. The fields therefore sum to the prediction minus the forest's expected value.
    """
    if not forest.features:
        return F.struct(*(F.lit(0.0).alias(name) for name in group_names))
    groups = np.array(
        [group_names.index(group_by_feature[feature]) for feature in forest.features]
    )
    inputs = FeatureMatrix(forest.features, bundles)
    explainer = Explainer(
        replace(forest, features=range(len(groups))), groups, len(group_names)
    )

    @F.arrow_udf(", ".join(f"{name} double" for name in group_names))
    def credits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contribs in explainer.predict(
            inputs.each(inputs.read(arrays)) for arrays in batches
        ):
            yield pa.StructArray.from_arrays(list(contribs.T), group_names)

    return credits(bundle(*inputs.parts))


@dataclass
class BoostedTreesModel(Fitted):
    """Adds a ``prediction`` column. Null, NaN and infinite inputs are treated as missing."""

    forest: Forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", predictions([self.forest])[0])


@dataclass
class BoostedTrees(Learner):
    """Fits one forest to ``label`` on numeric columns, which may contain missing values."""

    features: Sequence[Feature]
    label: str = "label"
    settings: TreeSettings = TreeSettings()

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        task = BoostingTask(self.features, self.label, self.settings)
        return BoostedTreesModel(fit_forests(dataset, [task])[0])
