"""Predict whiff (swing-and-miss) probability from a pitch's physical features alone."""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moundline.functions.outcomes import is_whiff
from moundline.models.dataset import SEED
from moundline.operators.frames import create_literal_df
from moundline.operators.materialize import materialize
from moundline.operators.skew import repartition_evenly
from moundline.pitching.features import FEATURES, get_usable_pitches
from moundline.pitching.pitches import all_not_null, deduplicate_pitches


def predict_latest_season_whiffs(
    pitches: DataFrame, run_values: DataFrame
) -> DataFrame:
    """Train on earlier seasons and predict whiff probability for each latest-season swing."""
    usable_df = get_usable_pitches(pitches, run_values).withColumn("whiff", is_whiff())
    swings = materialize(
        deduplicate_pitches(
            usable_df.filter(all_not_null("year", "whiff")), "year", "whiff", *FEATURES
        ),
        earliest=F.min("year"),
        latest=F.max("year"),
    )
    if swings.figures["earliest"] == swings.figures["latest"]:
        schema = "pitch_id bigint, whiff boolean, probability double"
        return create_literal_df(pitches.sparkSession, [], schema)

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    assembled_df = assembler.transform(
        swings.frame.withColumn("label", col("whiff").cast("double"))
    )
    is_latest = col("year") == swings.figures["latest"]
    classifier = GBTClassifier(
        maxIter=15, maxDepth=3, stepSize=0.2, minInstancesPerNode=20, seed=SEED
    )
    train_df = repartition_evenly(
        assembled_df.filter(~is_latest), "pitch_id", swings.row_count
    )
    scored_df = classifier.fit(train_df).transform(assembled_df.filter(is_latest))
    return scored_df.select(
        "pitch_id", "whiff", vector_to_array("probability")[1].alias("probability")
    )
