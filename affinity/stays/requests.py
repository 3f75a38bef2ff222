"""Scoring of feature records submitted as individual requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from affinity.stays.features import CAREGIVER_FLAG, LABEL, feature_values
from affinity.stays.model import StayModel
from affinity.stays.validation import missing_from_request


def score_requests(requests: DataFrame, model: StayModel) -> DataFrame:
    """Score a batch or stream of requests and return ``(request_id, los, missing, prediction)``.

    The prediction is null if ``missing`` is non-empty. Unknown items are ignored, duplicate items use their first
    entry, and items without a finite value are imputed with the model's fill value.
    """
    fill_values = model.scaling.fill
    validated = requests.withColumn("missing", missing_from_request(fill_values))
    # Regressors do not accept nulls, even in rows whose prediction is discarded.
    records = validated.fillna({CAREGIVER_FLAG: 0}).withColumn(
        "values", feature_values(fill_values)
    )
    prediction = when(array_size("missing") == 0, col("prediction")).alias("prediction")
    return model.predict(records).select("request_id", LABEL, "missing", prediction)
