"""Length-of-stay model evaluation: baseline metrics, cross-validation, early forecasting and feature weights."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from affinity.charts.series import length_of_stay
from affinity.charts.windows import (
    WINDOW_HOURS,
    filter_first_window,
    filter_stay_events,
)
from affinity.functions.arrays import constant_array, constant_table
from affinity.functions.times import HOURS_PER_DAY, add_hours
from affinity.operators.sampling import DEFAULT_SEED, TRAIN, fold_of, split_of
from affinity.plans.joins import skew_join, with_summary
from affinity.plans.parallel import run_concurrently
from affinity.plans.staging import stage
from affinity.stays.features import (
    LABEL,
    StayFeatures,
    extract_features,
    feature_values,
    build_stay_records,
)
from affinity.stays.metrics import error_aggregates, error_metrics
from affinity.stays.model import StayModel
from affinity.stays.regressors.linear import Ridge
from affinity.stays.scaling import Scaling
from affinity.stays.workflow import EVAL_PERCENT


def baseline_metrics(events: DataFrame, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """Compute error metrics for a baseline that always predicts the mean length of stay."""
    stays = stage(
        length_of_stay(filter_first_window(events, window_hours)).select(LABEL)
    )
    predictions = with_summary(stays, stays.agg(avg(LABEL).alias("prediction")))
    return predictions.agg(
        count("*").alias("n_stays"), avg(LABEL).alias("mean_los"), *error_aggregates()
    )


def _build_scaled_features(
    events: DataFrame, window_hours: int
) -> tuple[DataFrame, Scaling]:
    features = extract_features(events, window_hours)
    scaling = Scaling.fit(features)
    return scaling.apply(features.dense()).drop("values"), scaling


def cross_validate(
    events: DataFrame,
    num_folds: int = 5,
    algorithm: str = "linear",
    window_hours: int = WINDOW_HOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the out-of-fold prediction for each stay, along with its fold's error metrics.

    The prediction is null if the training folds are empty.
    """
    fold = fold_of("hadm_id", num_folds, seed)
    stays, scaling = _build_scaled_features(events, window_hours)
    stays = stage(stays.withColumn("fold", fold))

    def predict_fold(fold_id: int) -> DataFrame:
        test_df = stays.filter(col("fold") == fold_id)
        train_df = stays.filter(col("fold") != fold_id)
        if train_df.isEmpty():
            return test_df.withColumn("prediction", lit(None).cast("double"))
        return StayModel.fit(train_df, scaling, algorithm).predict_scaled(test_df)

    fold_predictions = run_concurrently(
        events.sparkSession, (partial(predict_fold, i) for i in range(num_folds))
    )
    predictions = stage(reduce(DataFrame.unionByName, fold_predictions).drop("scaled"))
    metrics = (
        error_metrics(predictions, ["fold"])
        .select("fold", "rmse", "mae")
        .toDF("fold", "fold_rmse", "fold_mae")
    )
    return with_summary(predictions, metrics, ["fold"]).select(
        "hadm_id", "fold", LABEL, "prediction", "fold_rmse", "fold_mae"
    )


def early_forecast(
    events: DataFrame,
    hours: int = HOURS_PER_DAY,
    eval_percent: float = EVAL_PERCENT,
    algorithm: str = "linear",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the full length of each stay from the events charted in its first ``hours``.

    Later events contribute only to the label. Imputation, scaling and the regressor are all fitted on the training
    split. If that split is empty, the prediction is 0.
    """
    split = split_of("hadm_id", eval_percent, seed)
    labels = stage(
        length_of_stay(events).select(
            "hadm_id", LABEL, add_hours(col("first_time"), hours).alias("end")
        )
    )
    early_events = skew_join(
        filter_stay_events(events), labels.drop(LABEL), "hadm_id"
    ).filter(col("charttime") < col("end"))
    records = build_stay_records(early_events)
    scaling = Scaling.fit(StayFeatures.summarize(records.filter(split == TRAIN)))

    features = records.select(
        "hadm_id", split.alias("split"), feature_values(scaling.fill).alias("values")
    )
    stays = stage(
        scaling.apply(features)
        .join(labels, "hadm_id")
        .select("hadm_id", "split", LABEL, "scaled")
    )
    model = StayModel.fit(stays.filter(col("split") == TRAIN), scaling, algorithm)
    return model.predict_scaled(stays).drop("scaled")


def feature_weights(
    events: DataFrame,
    penalty: float = 0.001,
    window_hours: int = WINDOW_HOURS,
    solver: str = "normal",
) -> DataFrame:
    """Fit a ridge regression on all stays and return each scaled feature's weight and the ``intercept``, in hours.

    The objective is the mean squared error plus ``penalty`` times the sum of the squared weights. Constant
    features are excluded from the fit and get a weight of 0.
    """
    stays, scaling = _build_scaled_features(events, window_hours)
    varying_indices = [i for i, span in enumerate(scaling.spans) if span is not None]
    n_stays, label_mean, label_stddev = stays.agg(
        count("*"), avg(LABEL), stddev_pop(LABEL)
    ).first()

    weights = (
        dict.fromkeys(scaling.names, 0.0) | {"intercept": label_mean} if n_stays else {}
    )
    if varying_indices and label_stddev:
        is_varying = constant_array(
            (span is not None for span in scaling.spans), "boolean"
        )
        inputs = F.filter("scaled", lambda _, i: is_varying[i]).alias("inputs")
        examples = stays.select(inputs, col(LABEL).alias("target"))
        model = Ridge.fit(
            examples, penalty * label_stddev, standardize=False, solver=solver
        )
        weights |= {
            scaling.names[i]: weight
            for i, weight in zip(varying_indices, model.weights, strict=True)
        }
        weights["intercept"] = model.intercept
    rows = (
        {"feature": feature, "weight": weight} for feature, weight in weights.items()
    )
    return constant_table(events.sparkSession, rows, "feature string, weight double")
