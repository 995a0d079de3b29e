"""Streaming price prediction for incoming homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gablecast.operators.price_model import PriceModel, PriceRegressor
from gablecast.sources.outputs import publish
from gablecast.sources.tables import sold_homes, stream_table, unpriced_homes
from gablecast.streaming.job import StreamJob
from gablecast.workspace import new_folder


class HomeScoring(StreamJob):
    """Scores incoming homes with the model saved in ``model_dir`` and appends the predictions."""

    def __init__(self, spark: SparkSession, folder: str, model_dir: str) -> None:
        super().__init__(spark, folder)
        self._model = PriceModel.read().session(spark).load(model_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = self._model.transform(batch_df).select("sale_id", "prediction")
        publish(
            self.spark,
            self.batch_folder("predictions", batch_id),
            predictions.write.parquet,
        )

    def result(self) -> DataFrame:
        return self.appended(
            "predictions", StructType.fromDDL("sale_id long, prediction double")
        )


def stream_score_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same model's streaming and batch predictions for each unpriced home."""
    folder = new_folder(spark, "home-scoring")
    model = PriceRegressor().fit(sold_homes(spark, data_dir))
    model.save(f"{folder}/model")
    job = HomeScoring(spark, folder, f"{folder}/model")
    stream_preds = job.catch_up(stream_table(spark, data_dir, "unpriced_homes"))
    batch_preds = model.transform(unpriced_homes(spark, data_dir))
    return stream_preds.join(
        batch_preds.selectExpr("sale_id", "prediction AS batch_prediction"), "sale_id"
    )
