"""Monitoring of a frozen model's forecast errors as actual prices of new sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.dates import month_start
from gablecast.functions.errors import error_pct
from gablecast.functions.numeric import is_finite
from gablecast.operators.baseline import DistrictBaseline
from gablecast.operators.stages import Fitted
from gablecast.sources.keyed_table import KeyedTable
from gablecast.sources.model_store import ModelStore
from gablecast.sources.tables import sold_homes, stream_table, training_sales
from gablecast.streaming.corrections import NoticeStateStore, RunningMeans
from gablecast.streaming.job import StreamJob
from gablecast.workspace import new_folder

_MEASURES = ("mean_error", "mae", "mse", "mean_error_pct")


class ForecastErrors(StreamJob):
    """Maintains a model's monthly error metrics for sales that are not in ``known_sales``.

    Retracting a corrected sale's error requires rescoring its previous version. The first run
    therefore persists the model and the known IDs, and a resumed job uses those instead of its
    ``model`` and ``known_sales`` arguments.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Fitted, known_sales: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        model_store = ModelStore(spark, f"{folder}/model")
        self._model = model_store.current() or model_store.publish(model)
        known_ids = known_sales.select("sale_id")
        self._known = KeyedTable(
            spark, f"{folder}/known", ["sale_id"], known_ids.schema
        )
        self._known.upsert(known_ids, version=0)
        self._ledger = NoticeStateStore(spark, f"{folder}/notices")
        self._errors = RunningMeans(
            spark, f"{folder}/errors", "month_start date", _MEASURES
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        known_ids = self._known.read_keys(batch_df)
        with self._ledger.record(
            batch_df.join(known_ids, "sale_id", "left_anti"), batch_id
        ) as changes:
            scored = self._model.transform(
                changes.filter(is_finite("price")).filter("price > 0")
            )
            error = F.col("prediction") - F.col("price")
            metrics = dict(
                zip(_MEASURES, (error, F.abs(error), error * error, error_pct()))
            )
            self._errors.add(
                scored.withColumns({"month_start": month_start(), **metrics}), batch_id
            )

    def result(self) -> DataFrame:
        return self._errors.means().selectExpr(
            "month_start",
            "sale_count",
            "mean_error",
            "mae",
            "sqrt(mse) AS rmse",
            "mean_error_pct",
        )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale feed and return the district baseline's monthly errors on new sales."""
    model = DistrictBaseline().fit(training_sales(spark, data_dir))
    folder = new_folder(spark, "forecast-errors")
    job = ForecastErrors(spark, folder, model, sold_homes(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "sale_feed"))
