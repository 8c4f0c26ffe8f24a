"""Model quality metrics, computed by distributed Spark jobs."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roc_auc(df: DataFrame, score: str, label: str) -> float:
    """Exact area under the ROC curve (no score binning).  The evaluator
    sorts scores with a range-partitioned distributed sort."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(df.select(F.col(score).cast("double"), F.col(label).cast("double"))))


def mean_absolute_error(df: DataFrame, prediction: str, label: str) -> float:
    return float(df.agg(F.avg(F.abs(F.col(prediction) - F.col(label)))).collect()[0][0])
