"""Score new detections using only the saved models and preprocessor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.jobs.run_folder import RunFolder
from emberline.models.forest import RiskForest
from emberline.models.preparation import FittedPreprocessor
from emberline.models.zones import Zones
from emberline.operators.versions import VERSION_COLUMNS, get_latest_deliveries
from emberline.runtime.frames import translate
from emberline.schema import ID_COLUMN, RISK_COLUMN


def prepare_feed(run: RunFolder, feed_df: DataFrame) -> DataFrame:
    """Preprocess the latest delivery of each detection with the saved imputation values, encodings and ranges."""
    preprocessor = FittedPreprocessor.load(run.spark, run.model("preparation"))
    return preprocessor.transform(get_latest_deliveries(feed_df).drop(*VERSION_COLUMNS))


def score_feed(run: RunFolder, feed_df: DataFrame) -> DataFrame:
    """Write and return each detection's rule-based risk level, random forest prediction and zone."""
    forest = RiskForest.load(run.spark, run.model("forest"))
    zone_model = Zones.load(run.spark, run.model("zones"))
    scored_df = zone_model.assign(forest.predict(prepare_feed(run, feed_df)))
    zone_name = translate(col("zone_id"), zone_model.names, "string").alias("zone_name")
    return run.write(
        "score",
        "detections",
        scored_df.select(ID_COLUMN, RISK_COLUMN, "scorable", "prediction", zone_name),
    )
