"""Evaluate predicted probabilities against labels, with bankrupt as the positive class.

The input has one row per company and model, with a ``probability`` from 0 to 1, a 0/1 ``bankrupt``
label and the ``by`` columns that identify the model. F1 is always computed for the positive class.
Averaged over both classes, it would look excellent for a model that predicts no bankruptcies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goingconcern.functions.numbers import bin_index
from goingconcern.functions.risk import HIGH_RISK_THRESHOLD
from goingconcern.operators.ordered import OrderedGroups, preceding_sum, group_sum


def precision_recall_f1_columns() -> list[Column]:
    """Return precision, recall and F1 expressions over the ``tp``, ``fp`` and ``fn`` columns."""
    return [
        F.expr("try_divide(tp, tp + fp) AS precision_score"),
        F.expr("try_divide(tp, tp + fn) AS recall_score"),
        F.expr("try_divide(2 * tp, 2 * tp + fp + fn) AS f1"),
    ]


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 and base rate to rows of confusion matrix counts."""
    return counts_df.select(
        "*",
        F.expr("try_divide(tp + tn, tp + fp + fn + tn) AS accuracy"),
        *precision_recall_f1_columns(),
        F.expr("try_divide(tp + fn, tp + fp + fn + tn) AS base_rate"),
    )


def compute_confusion_metrics(
    scores_df: DataFrame, by: Sequence[str], threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix and metrics at an inclusive ``threshold``."""
    is_flagged = F.col("probability") >= threshold
    is_bankrupt = F.col("bankrupt") == 1
    counts_df = scores_df.groupBy(*by).agg(
        F.count_if(is_flagged & is_bankrupt).alias("tp"),
        F.count_if(is_flagged & ~is_bankrupt).alias("fp"),
        F.count_if(~is_flagged & is_bankrupt).alias("fn"),
        F.count_if(~is_flagged & ~is_bankrupt).alias("tn"),
    )
    return with_metrics(counts_df)


def sweep_thresholds(
    scores_df: DataFrame, by: Sequence[str], steps: int = 100
) -> DataFrame:
    """Compute the confusion matrix per model and ``step``, at inclusive threshold step / steps.

    Each score is counted once, at the highest step that flags it, so the window runs only over
    pre-aggregated counts.
    """
    probability = F.col("probability")
    nearest = F.rint(probability * steps).cast("int")
    last_step = F.when(probability >= nearest / steps, nearest).otherwise(nearest - 1)
    counts_df = _class_counts(scores_df, by, last_step.alias("step"))
    # The map holds at most steps + 1 entries per model and lets steps with no scores keep a row.
    entries = F.collect_list(F.struct("step", F.struct("failed", "healthy")))
    grid_df = (
        counts_df.groupBy(*by)
        .agg(F.map_from_entries(entries).alias("counts"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .selectExpr(
            *by,
            "step",
            "counts[step].failed AS failed",
            "counts[step].healthy AS healthy",
        )
        .fillna(0, ["failed", "healthy"])
    )
    model_window = Window.partitionBy(*by)
    cumulative_window = model_window.orderBy(F.desc("step"))
    tp = F.sum("failed").over(cumulative_window)
    fp = F.sum("healthy").over(cumulative_window)
    return grid_df.select(
        *by,
        "step",
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("failed").over(model_window) - tp).alias("fn"),
        (F.sum("healthy").over(model_window) - fp).alias("tn"),
    )


def compute_roc_curve(
    scores_df: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute the exact ROC curve, with one row per model and distinct score (``threshold``).

    ``failed`` and ``healthy`` count companies with exactly that score, ``tp`` and ``fp`` count
    those at or above it, and ``positives`` and ``negatives`` are the model's class totals.
    """
    counts_df = _class_counts(scores_df, by, F.col(score_col).alias("threshold"))
    failed = F.col("failed")
    healthy = F.col("healthy")
    sortable_df = counts_df.withColumn("descending", -F.col("threshold"))
    curve_df = OrderedGroups.of(sortable_df, by, ["descending"]).measure(
        failed_above=preceding_sum(failed),
        healthy_above=preceding_sum(healthy),
        positives=group_sum(failed),
        negatives=group_sum(healthy),
    )
    return curve_df.select(
        *counts_df.columns,
        (F.col("failed_above") + failed).alias("tp"),
        (F.col("healthy_above") + healthy).alias("fp"),
        "positives",
        "negatives",
    )


def roc_area() -> Column:
    """Return an aggregate expression for the area under a ROC curve (AUC).

    This is the fraction of bankrupt-healthy pairs ranked correctly, with ties counting as half.
    """
    negatives_below = F.col("negatives") - F.col("fp") + F.col("healthy") / 2
    pair_count = F.max("positives").cast("double") * F.max("negatives")
    return F.try_divide(F.sum(F.col("failed") * negatives_below), pair_count)


def find_best_threshold(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximises F1 for each model, choosing the highest on ties."""
    curve_df = compute_roc_curve(scores_df, by).withColumn(
        "fn", F.col("positives") - F.col("tp")
    )
    best = F.max(F.struct("f1", "threshold", "tp", "fp", "fn")).alias("best")
    return (
        curve_df.select("*", *precision_recall_f1_columns())
        .groupBy(*by)
        .agg(best)
        .select(*by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1")
    )


def compute_ranking_metrics(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each model."""
    precision_sum = F.sum(F.col("failed") * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    return (
        compute_roc_curve(scores_df, by)
        .groupBy(*by)
        .agg(
            F.sum(F.col("failed") + F.col("healthy")).alias("companies"),
            F.sum("failed").alias("bankrupt_companies"),
            roc_area().alias("roc_area"),
            F.try_divide(precision_sum, F.sum("failed")).alias("average_precision"),
        )
    )


def compute_calibration(
    scores_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute predicted and observed bankruptcy rates per model and probability bin."""
    probability = F.col("probability")
    error = probability - F.col("bankrupt")
    bin_no = F.least(bin_index(probability, num_bins), F.lit(num_bins - 1))
    return scores_df.groupBy(*by, bin_no.alias("bin")).agg(
        F.count("*").alias("companies"),
        F.sum("bankrupt").alias("bankrupt_companies"),
        F.avg(probability).alias("mean_probability"),
        F.avg("bankrupt").alias("bankruptcy_rate"),
        F.avg(error * error).alias("squared_error"),
    )


def _class_counts(scores_df: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    is_bankrupt = F.col("bankrupt") == 1
    return scores_df.groupBy(*by, bucket).agg(
        F.count_if(is_bankrupt).alias("failed"),
        F.count_if(~is_bankrupt).alias("healthy"),
    )
