"""Length-of-stay jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from affinity.charts.windows import WINDOW_HOURS, filter_first_window
from affinity.functions.arrays import constant_table
from affinity.plans.parallel import run_concurrently
from affinity.plans.staging import create_scratch_dir
from affinity.sources.tables import read_table
from affinity.stays import studies
from affinity.stays.features import (
    LABEL,
    MAX_FEATURES,
    explode_features,
    collect_features,
    extract_features,
    build_long_matrix,
    build_stay_records,
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_events")


def _read_chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_lines")


def feature_matrix(
    spark: SparkSession, data_dir: str, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return the first value per stay and item, imputed if missing, with the caregiver flag and length of stay."""
    return build_long_matrix(
        build_stay_records(
            filter_first_window(_read_events(spark, data_dir), window_hours)
        )
    )


def feature_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    window_hours: int = WINDOW_HOURS,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Return the feature matrix with one row per stay and one column per item. Fails above ``max_features`` items."""
    return extract_features(
        _read_events(spark, data_dir), window_hours, max_features
    ).wide()


def los_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a baseline that always predicts the mean length of stay."""
    return studies.baseline_metrics(_read_events(spark, data_dir))


def los_cross_validate(
    spark: SparkSession, data_dir: str, folds: int = 5, algorithm: str = "linear"
) -> DataFrame:
    """Cross-validate the regressor and return an out-of-fold prediction for each stay."""
    return studies.cross_validate(_read_events(spark, data_dir), folds, algorithm)


def los_first_day_forecast(
    spark: SparkSession, data_dir: str, algorithm: str = "linear"
) -> DataFrame:
    """Forecast the full length of every stay from its first 24 hours."""
    return studies.early_forecast(_read_events(spark, data_dir), algorithm=algorithm)


def los_feature_weights(
    spark: SparkSession, data_dir: str, penalty: float = 0.001, solver: str = "normal"
) -> DataFrame:
    """Return the feature weights of a linear length-of-stay model. Over 4,096 features require the l-bfgs solver."""
    return studies.feature_weights(
        _read_events(spark, data_dir), penalty, solver=solver
    )
