"""Per-class quality of a classifier's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_report(pairs: DataFrame, true_col: str = "true_class",
                          pred_col: str = "predicted_class") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages. Built from the (true, predicted) confusion counts, a
    table of classes squared at most that is kept, so the model predicts each row once."""
    conf = pairs.groupBy(true_col, pred_col).agg(F.count(F.lit(1)).alias("n")).persist()
    tp = conf.filter(F.col(true_col) == F.col(pred_col)).select(
        F.col(true_col).alias("class"), F.col("n").alias("tp"))
    support = conf.groupBy(F.col(true_col).alias("class")).agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(F.col(pred_col).alias("class")).agg(F.sum("n").alias("predicted"))
    classes = support.select("class").union(predicted.select("class")).distinct()
    per = (classes.join(tp, "class", "left").join(support, "class", "left")
           .join(predicted, "class", "left").fillna(0, ["tp", "support", "predicted"]))
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.select("class", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.coalesce(F.try_divide(
        F.lit(2.0) * F.col("precision") * F.col("recall"),
        F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = per.agg(F.sum("tp").alias("right"), F.sum("support").alias("rows"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                     F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.try_divide(F.col("right").cast("double"), F.col("rows"))
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"),
                 acc.alias("recall"), acc.alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("rows").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"),
                 F.try_divide(F.col("wp"), F.col("rows")).alias("precision"),
                 F.try_divide(F.col("wr"), F.col("rows")).alias("recall"),
                 F.try_divide(F.col("wf"), F.col("rows")).alias("f1"),
                 F.col("rows").alias("support")))).alias("s")).select("s.*")
    return per.select("class", "precision", "recall", "f1",
                      F.col("support").cast("long").alias("support")) \
        .unionByName(summary.withColumn("support", F.col("support").cast("long")))
