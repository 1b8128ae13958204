"""Signal-strength classifier: predict a trade's confidence band from its other fields.

Training and scoring are Spark ML pipelines (JVM-side feature encoding and a random
forest), so both scale with the cluster.  The hold-out fifth is chosen by a hash of the
row's own values, so exact copies fall on the same side and the split is the same on
every run and partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.functions.labels import signal_strength
from formwatch.sources.schemas import TRADE_COLUMNS

CATEGORICAL = ["transaction_code", "acquired_disposed", "security_title"]
NUMERIC = ["shares", "price_per_share", "shares_after_transaction"]
ROWS_PER_TASK = 500_000
OUTPUT_COLUMNS = ["cik", "insider_name", "filing_date", "shares", "price_per_share",
                  "transaction_code", "label", "predicted_label"]


def labeled_trades(trades: DataFrame) -> DataFrame:
    return (trades.where(F.col("confidence_score").isNotNull())
            .withColumn("label", signal_strength("confidence_score")))


def holdout_flag(df, columns=TRADE_COLUMNS, folds: int = 5):
    """True for the deterministic hold-out fifth, chosen by the row's own values."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(folds)) == 0


def _features(df: DataFrame) -> DataFrame:
    cols = {f"{c}_cat": F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in CATEGORICAL}
    cols.update({f"{c}_f": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC})
    cols["price_is_zero"] = (F.coalesce(F.col("price_per_share"), F.lit(-1.0)) == 0).cast("double")
    cols["filing_lag"] = F.coalesce(F.datediff("filing_date", "transaction_date").cast("double"), F.lit(-1.0))
    return df.withColumns(cols)


def build_pipeline(seed: int = 7, trees: int = 20, depth: int = 6) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    label_ix = StringIndexer(inputCol="label", outputCol="label_ix")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC] + ["price_is_zero", "filing_lag"],
        outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_ix", numTrees=trees,
                                    maxDepth=depth, seed=seed, predictionCol="prediction_ix")
    return Pipeline(stages=[*indexers, encoder, label_ix, assembler, forest])


def spread(train: DataFrame, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Training data in at least as many parts as the cluster runs at once, and in more if a part
    would hold over ``rows_per_task`` of the ``rows``: the forest keeps its own, much wider copy of
    each part, so a task's share must not grow with the table."""
    parts = max(train.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    return train.repartition(parts) if train.rdd.getNumPartitions() < parts else train


def train_and_score(trades: DataFrame, seed: int = 7) -> DataFrame:
    """Fit on four fifths of the labeled trades and score the held-out fifth."""
    labeled = _features(labeled_trades(trades).withColumn("__holdout", holdout_flag(trades)))
    train = labeled.where(~F.col("__holdout"))
    # Training makes several passes, so the features are cached.
    train = spread(train, labeled_trades(trades).count()).persist(StorageLevel.MEMORY_AND_DISK)
    test = labeled.where(F.col("__holdout"))
    model = build_pipeline(seed).fit(train)  # several passes: indexers, then the forest
    train.unpersist()
    label_model = next(s for s in model.stages if getattr(s, "getOutputCol", lambda: "")() == "label_ix")
    to_text = IndexToString(inputCol="prediction_ix", outputCol="predicted_label", labels=label_model.labels)
    scored = to_text.transform(model.transform(test))
    return scored.select(*OUTPUT_COLUMNS)
