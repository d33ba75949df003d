"""Learned corrections of the routing estimate and anomaly scores for landed delays.

Both train and score with distributed Spark plans: the correction model is a linear
regression over the stored fact, and the anomaly baseline is a grouped aggregate per lane.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import computed_once

NUMERIC_FEATURES = ["segment_pace", "pace", "segment_size"]
CATEGORY_FEATURES = ["route_type", "source_state", "destination_state"]


def eta_features(fact_like: DataFrame, trip_attrs: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact-shaped rows with the inputs of the travel-time model.

    Numbers do not depend on how far a journey has come: kilometres a minute of the segment and
    of the way so far, and the size of the segment.  ``trip_attrs`` holds (trip_uuid,
    route_type); a trip with several rows takes the smallest route type so that joins never
    multiply fact rows.
    """
    route = trip_attrs.groupBy("trip_uuid").agg(F.min("route_type").alias("route_type"))
    loc = locations.groupBy("location_id").agg(F.min("location_state").alias("state"))
    src = loc.select(F.col("location_id").alias("source_location_id"), F.col("state").alias("source_state"))
    dst = loc.select(
        F.col("location_id").alias("destination_location_id"), F.col("state").alias("destination_state")
    )
    rows = (
        fact_like.join(route, "trip_uuid", "left")
        .join(src, "source_location_id", "left")
        .join(dst, "destination_location_id", "left")
    )
    segment, so_far = (F.greatest(F.coalesce(F.col(c), F.lit(1)), F.lit(1)) for c in ("segment_osrm_time", "osrm_time"))
    numbers = {
        "segment_pace": F.col("segment_osrm_distance") / segment,
        "pace": F.col("actual_distance") / so_far,
        "segment_size": F.ln(segment),
    }
    return rows.withColumns(
        {
            **{name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in numbers.items()},
            # Category values are prefixed so that an empty state is still a usable label.
            **{c: F.concat(F.lit("v:"), F.coalesce(F.col(c), F.lit("(unknown)"))) for c in CATEGORY_FEATURES},
        }
    )


def fit_time_ratio(train: DataFrame, penalty: float = 0.1) -> PipelineModel:
    """Regression of actual over estimated time on the inputs of ``eta_features``.

    Rows weigh as much as their estimate is long, since minutes count, not shares.  Values that
    training never saw get a category of their own.
    """
    codes, flags = [f"{c}_code" for c in CATEGORY_FEATURES], [f"{c}_flags" for c in CATEGORY_FEATURES]
    stages = [
        StringIndexer(inputCols=CATEGORY_FEATURES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *flags], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="ratio", weightCol="weight", predictionCol="predicted_ratio", regParam=penalty),
    ]
    estimate = F.col("osrm_time").cast("double")
    rows = train.filter("osrm_time > 0").withColumns({"ratio": F.col("actual_time") / estimate, "weight": estimate})
    # Every stage goes over the rows again.
    return Pipeline(stages=stages).fit(
        computed_once(rows.select(*NUMERIC_FEATURES, *CATEGORY_FEATURES, "ratio", "weight"), "training")
    )


def eta_correction(
    stored_fact: DataFrame,
    stored_trip: DataFrame,
    locations: DataFrame,
    new_fact: DataFrame,
    new_trip_attrs: DataFrame,
) -> DataFrame:
    """Predict actual trip time for new fact rows from what the stored fact teaches.

    Training uses stored rows with actual and estimated time, never the measures that
    reveal the answer (actual_time, segment_actual_time, start_scan_to_end_scan) as
    inputs, and never a trip that is being scored.  The prediction scales the routing
    estimate, so it transfers between rows taken at different points of a journey.
    """
    train_rows = (
        stored_fact.filter(F.col("actual_time").isNotNull() & F.col("osrm_time").isNotNull())
        .dropDuplicates()
        .join(new_fact.select("trip_uuid"), "trip_uuid", "left_anti")
    )
    model = fit_time_ratio(eta_features(train_rows, stored_trip.select("trip_uuid", "route_type"), locations))
    scored = model.transform(eta_features(new_fact, new_trip_attrs, locations))
    return scored.select("trip_uuid", (F.col("osrm_time") * F.col("predicted_ratio")).alias("predicted_actual_time"))


def delay_anomaly_scores(
    landed_clean: DataFrame, stored_fact: DataFrame, min_lane_rows: int = 5, threshold: float = 3.0
) -> DataFrame:
    """Score landed segments for unusual delay against their lane and time of day.

    Segment delay is segment_actual_time - segment_osrm_time.  The expected delay of a
    segment is its lane's mean delay in the stored fact (the overall mean when the lane
    has fewer than ``min_lane_rows`` stored rows) plus the median offset of landed
    segments starting in the same hour of day.  The score is the difference from the
    expectation in units of the lane's standard deviation (or the overall one);
    ``is_anomaly`` marks scores beyond ``threshold`` either way.
    """
    seg_delay = F.col("segment_actual_time") - F.col("segment_osrm_time")
    stored = stored_fact.select(
        F.col("source_location_id").alias("source_center"),
        F.col("destination_location_id").alias("destination_center"),
        seg_delay.cast("double").alias("d"),
    ).filter(F.col("d").isNotNull())
    overall = stored.agg(F.avg("d").alias("g_mean"), F.stddev("d").alias("g_sd"))
    lanes = stored.groupBy("source_center", "destination_center").agg(
        F.count(F.lit(1)).alias("lane_rows"), F.avg("d").alias("lane_mean"), F.stddev("d").alias("lane_sd")
    )
    g_mean = overall.select("g_mean").scalar()
    g_sd = overall.select("g_sd").scalar()
    rows = landed_clean.select(
        "trip_uuid",
        "source_file",
        "source_center",
        "destination_center",
        "od_start_time",
        seg_delay.cast("double").alias("segment_delay"),
        F.hour("od_start_time").alias("hour_of_day"),
    )
    with_lane = rows.join(lanes, ["source_center", "destination_center"], "left")
    usable = F.coalesce(F.col("lane_rows"), F.lit(0)) >= min_lane_rows
    base_mean = F.when(usable, F.col("lane_mean")).otherwise(g_mean)
    base_sd = F.when(usable & (F.col("lane_sd") > 0), F.col("lane_sd")).otherwise(g_sd)
    residual = with_lane.withColumn("__base", base_mean).withColumn("__sd", base_sd)
    by_hour = residual.groupBy("hour_of_day").agg(
        F.percentile_approx(F.col("segment_delay") - F.col("__base"), 0.5, 10_000).alias("hour_offset")
    )
    scored = residual.join(by_hour, "hour_of_day", "left").withColumn(
        "expected_delay", F.col("__base") + F.coalesce(F.col("hour_offset"), F.lit(0.0))
    )
    score = (F.col("segment_delay") - F.col("expected_delay")) / F.nullif(F.col("__sd"), F.lit(0.0))
    return scored.select(
        "trip_uuid",
        "source_file",
        "source_center",
        "destination_center",
        "od_start_time",
        "segment_delay",
        "expected_delay",
        score.alias("anomaly_score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"),
    )
