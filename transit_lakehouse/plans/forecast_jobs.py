"""Learned forecasts: arrival delay at upcoming stops, and carriage crowding per stop and hour.

Training examples are built with DataFrame joins over decoded feeds and the
flat vehicle feed; models are Spark ML estimators trained on executors. Each job
holds out the latest fifth of poll time, trains on the rest and returns the
held-out rows with their predictions, so accuracy is measured on the future.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from transit_lakehouse.functions import feed_schema as fs
from transit_lakehouse.functions.timefmt import poll_epoch, utc_hour_of_day
from transit_lakehouse.operators import feed
from transit_lakehouse.operators.asof import asof_join
from transit_lakehouse.plans import feed_jobs, inputs, report_jobs
from transit_lakehouse.session import checkpointed

HOLDOUT_SHARE = 0.2


def occupancy_rank(name: Column, enum: str = "VehiclePosition.OccupancyStatus") -> Column:
    """An occupancy enum name as its number (EMPTY 0 ... FULL 5), NULL when unknown."""
    names = [n for n, _ in sorted(fs.enum_values(enum), key=lambda v: v[1])]
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), name)
    return F.when(pos > 0, pos - 1).cast("double")


def split_by_time(df: DataFrame, time_col: str, known_col: str | None = None,
                  holdout: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Test on rows from the (1 - holdout) quantile of ``time_col`` on, train on those known before it.

    ``known_col`` is the time at which a row's label became known (default: ``time_col``). A row
    from before the cut whose label came later belongs to neither part.
    """
    cut = df.approxQuantile(time_col, [1.0 - holdout], 0.001)[0]
    return df.where(F.col(known_col or time_col) < cut), df.where(F.col(time_col) >= cut)


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str], label: str, time_col: str,
                 known_col: str | None = None, seed: int = 7) -> DataFrame:
    """Fit gradient-boosted trees on ``train`` and predict ``test``; a missing feature reads -1.

    The trees learn from the earlier part of ``train``. Its later part tells how much of their
    deviation from the mean holds up on new rows, and predictions are shrunk towards the mean
    by that factor (0 to 1), so features that carry nothing do no harm.
    """
    train, test = train.fillna(-1.0, features), test.fillna(-1.0, features)
    early, late = split_by_time(train, time_col, known_col)
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    model = Pipeline(stages=[assembler, GBTRegressor(featuresCol="_features", labelCol=label, maxIter=30,
                                                     maxDepth=4, seed=seed)]).fit(early)
    mean = train.agg(F.avg(label)).first()[0]
    held = model.transform(late).agg(F.covar_pop("prediction", label), F.var_pop("prediction")).first()
    factor = min(1.0, max(0.0, held[0] / held[1])) if held[1] else 0.0
    shrunk = F.lit(mean) + F.lit(factor) * (F.col("prediction") - F.lit(mean))
    return model.transform(test).withColumn("prediction", shrunk).drop("_features")


def arrival_delay_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per arrival prediction with a later observed visit of that trip at that stop.

    Features: the feed's predicted delay, seconds until the predicted arrival,
    stops ahead, hour of day, the change of the predicted delay since the
    previous poll, and the delay the same trip actually had at its latest station
    visit before the poll (from its reported positions; -1 fill when none).
    Label: the delay the train actually had at that stop.
    """
    stus = feed.stop_time_updates(feed_jobs.trip_updates(spark, data_dir)).where(
        F.col("arrival_time").isNotNull() & F.col("arrival_delay").isNotNull() & F.col("trip_id").isNotNull()
        & F.col("stop_id").isNotNull())
    preds = checkpointed(stus.select(
        "trip_id", "stop_id", F.col("ingest_time").alias("predicted_at"), poll_epoch("ingest_time").alias("poll"),
        "arrival_time", F.col("arrival_delay").cast("double").alias("feed_delay"),
        F.col("pos").cast("double").alias("stops_ahead"),
    ).dropDuplicates(["trip_id", "stop_id", "predicted_at"]))
    visits = checkpointed(report_jobs.visits(spark, data_dir).select("trip_id", "stop_id", "arrived"))
    # Delay each visit actually had: arrival against the schedule implied by the last prediction before it.
    visit_delay = asof_join(visits, preds, ["trip_id", "stop_id"], "arrived", "poll",
                            ["arrival_time", "feed_delay"]).where(F.col("arrival_time").isNotNull()).select(
        "trip_id", F.col("arrived").alias("visit_at"),
        (F.col("arrived") - (F.col("arrival_time") - F.col("feed_delay"))).cast("double").alias("recent_delay"))
    # The next visit at or after the poll: an as-of join on negated time.
    ahead = asof_join(preds.withColumn("_t", -F.col("poll")),
                      visits.withColumn("_t", -F.col("arrived")), ["trip_id", "stop_id"], "_t", "_t", ["arrived"])
    ahead = asof_join(ahead.where(F.col("arrived").isNotNull()), visit_delay, ["trip_id"], "poll", "visit_at",
                      ["recent_delay"])
    w = Window.partitionBy("trip_id", "stop_id").orderBy("poll")
    return ahead.select(
        "trip_id", "stop_id", "predicted_at", "poll", "arrived", "feed_delay", "stops_ahead",
        (F.col("arrival_time") - F.col("poll")).cast("double").alias("lead_s"),
        utc_hour_of_day("poll").cast("double").alias("hour_of_day"),
        F.coalesce(F.col("feed_delay") - F.lag("feed_delay").over(w), F.lit(0.0)).alias("delay_trend"),
        "recent_delay",
        (F.col("arrived") - (F.col("arrival_time") - F.col("feed_delay"))).cast("double").alias("actual_delay"),
    )


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out arrival predictions: the feed's delay, the learned delay and the delay that happened."""
    ex = checkpointed(arrival_delay_examples(spark, data_dir))
    train, test = split_by_time(ex, "poll", "arrived")
    feats = ["feed_delay", "lead_s", "stops_ahead", "hour_of_day", "delay_trend", "recent_delay"]
    out = _fit_predict(train, test, feats, "actual_delay", "poll", "arrived")
    return out.select("trip_id", "stop_id", "predicted_at", "feed_delay", "actual_delay",
                      F.col("prediction").alias("forecast_delay"),
                      F.abs(F.col("prediction") - F.col("actual_delay")).alias("forecast_abs_error"),
                      F.abs(F.col("feed_delay") - F.col("actual_delay")).alias("feed_abs_error"))


def crowding_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per carriage seen stopped at a station, with the latest prediction made for it.

    Label: the carriage's occupancy reported in the consist while stopped.
    Features: the predicted carriage load and departure occupancy from the trip
    update, carriage position, hour of day, and how long before the prediction was made.
    """
    ents = checkpointed(inputs.entities(inputs.feed_polls(spark, data_dir), extensions=True, fields=[
        *feed_jobs.EXTENSION_FIELDS["consist"], *feed_jobs.EXTENSION_FIELDS["carriage_seq_predictive_occupancy"],
        "vehicle.current_status", "vehicle.stop_id"]))
    v = F.col("entity.vehicle")
    observed = (
        ents.where(v.isNotNull() & (v["current_status"] == "STOPPED_AT") & v["stop_id"].isNotNull())
        .select("ingest_time", v["trip"]["trip_id"].alias("trip_id"), v["stop_id"].alias("stop_id"),
                F.explode(v["consist"]).alias("c"))
        .select("trip_id", "stop_id", poll_epoch("ingest_time").alias("seen"),
                F.col("c.position_in_consist").alias("position_in_consist"),
                occupancy_rank(F.col("c.occupancy_status"), "CarriageDescriptor.OccupancyStatus").alias("occupancy"))
        .where(F.col("occupancy").isNotNull() & F.col("trip_id").isNotNull())
    )
    predicted = feed.unnest_extension(ents, "carriage_seq_predictive_occupancy").select(
        "trip_id", "stop_id", "position_in_consist", poll_epoch("ingest_time").alias("predicted_at"),
        occupancy_rank(F.col("occupancy_status"), "CarriageDescriptor.OccupancyStatus").alias("predicted_load"),
        occupancy_rank(F.col("departure_occupancy_status"), "StopTimeUpdate.OccupancyStatus")
        .alias("departure_load"),
    ).where(F.col("trip_id").isNotNull())
    joined = asof_join(observed, predicted, ["trip_id", "stop_id", "position_in_consist"], "seen", "predicted_at",
                       ["predicted_at", "predicted_load", "departure_load"])
    return joined.select(
        "trip_id", "stop_id", "position_in_consist", "seen",
        utc_hour_of_day("seen").cast("double").alias("hour_of_day"),
        F.col("position_in_consist").cast("double").alias("carriage"),
        "predicted_load", "departure_load",
        (F.col("seen") - F.col("predicted_at")).cast("double").alias("prediction_age_s"),
        "occupancy",
    )


def crowding_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out carriage occupancy forecasts per stop, hour and carriage, with what was observed."""
    ex = checkpointed(crowding_examples(spark, data_dir))
    train, test = split_by_time(ex, "seen")
    feats = ["hour_of_day", "carriage", "predicted_load", "departure_load", "prediction_age_s"]
    out = _fit_predict(train, test, feats, "occupancy", "seen")
    return out.select("trip_id", "stop_id", F.col("hour_of_day").cast("int").alias("hour_of_day"),
                      "position_in_consist", "predicted_load", F.col("occupancy").alias("observed_occupancy"),
                      F.col("prediction").alias("forecast_occupancy"))
