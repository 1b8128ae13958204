"""A quality classifier trained by co-training.

Two views describe a document: its text content (hashed word endings and how often words
repeat) and its page metadata (language, source, length and layout figures).  Each view
has a logistic regression.  In every round each model labels a pool of unlabelled
documents, and the labels it is sure of join the other model's training rows.  Last, both
models' log-odds are calibrated together on labelled rows that neither has seen, which
gives one probability of good quality.

Only the labelled training rows are bounded: ``max_labelled`` of each class, chosen by a hash of
their id.  The unlabelled pool is ``pool_share`` of all documents and grows with them.  A rare class is thus learnt from
as many rows as it has; weights restore the classes' shares, so that scores stay
probabilities.  Every document is scored, in one pass and without a shuffle.  Null text
counts as empty, null metadata as a value of its own.  If no document is labelled with one
of the two classes there is nothing to learn: every document is accepted with a score of 1."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwatch.llm.common import shared_folder, stored, text_or_empty

TEXT_FEATURES = 4096
PAGE_FEATURES = 256


def with_views(documents: DataFrame) -> DataFrame:
    """doc_id, text_view, page_view and ``document``, the whole row."""
    text, n = F.col("text"), F.greatest(F.length("text"), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n

    words = F.size("words")
    described = (documents.select("doc_id", F.struct("*").alias("document"), text_or_empty().alias("text"), F.coalesce("lang", F.lit("?")).alias("lang"),
                                  F.coalesce("source", F.lit("?")).alias("source"))
                 .withColumn("words", F.split("text", r"\s+"))
                 .withColumns({
                     "endings": F.transform("words", lambda w: F.right(w, F.lit(3))),
                     "repetition": 1 - F.size(F.array_distinct("words")) / words,
                     "log_length": F.log10(n + 0.0) / 5, "word_length": F.least(n / words / 10, F.lit(5.0)),
                     "upper": share(r"\p{Lu}"), "symbols": share(r"[^\p{L}\p{N}\s]"), "digits": share(r"\p{N}"),
                     "lines": F.least(10 * share("\n"), F.lit(5.0))}))
    page = FeatureHasher(numFeatures=PAGE_FEATURES, outputCol="page_view", inputCols=[
        "lang", "source", "log_length", "word_length", "upper", "symbols", "digits", "lines"])
    counts = HashingTF(numFeatures=TEXT_FEATURES, inputCol="endings", outputCol="counts")
    unit = Normalizer(inputCol="counts", outputCol="unit_counts")
    text_view = VectorAssembler(inputCols=["unit_counts", "repetition"], outputCol="text_view")
    for step in (page, counts, unit, text_view):
        described = step.transform(described)
    return described.select("doc_id", "document", "text_view", "page_view")


def fitted(estimator: LogisticRegression, rows: DataFrame):
    """The fitted model, saved and loaded again.

    A freshly fitted one drags its training summary along, and with it the session, which
    can't be sent to executors once a job in it has observed metrics."""
    path = shared_folder(rows.sparkSession, "quality-model")
    estimator.fit(rows).save(path)
    return LogisticRegressionModel.load(path)


def fit_view(view: str, rows: DataFrame):
    model = LogisticRegression(featuresCol=view, labelCol="label", weightCol="weight", regParam=0.001, maxIter=20)
    model.setRawPredictionCol(f"{view}_raw").setProbabilityCol(f"{view}_p").setPredictionCol(f"{view}_label")
    return fitted(model, rows)


def log_odds(view: str) -> Column:
    return vector_to_array(f"{view}_raw")[1]


def labelled_sample(documents: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame | None:
    """doc_id, label, weight, known and held: up to ``max_labelled`` documents of each class.

    A quarter of each class is held out, at least one document; a class's only document is
    on both sides.  None if a class has no document."""
    usable = stored(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
                    .join(documents.select("doc_id"), "doc_id", "left_semi"), "labels")
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    by_hash = F.xxhash64(F.lit(3), "doc_id")
    taken = {label: min(n, max_labelled) for label, n in sizes.items()}
    per_row = sum(taken.values()) / sum(sizes.values())
    good, bad = (usable.where(F.col("label") == label).orderBy(by_hash, "doc_id").limit(max_labelled)
                 .withColumns({"weight": F.lit(sizes[label] / taken[label] * per_row), "only": F.lit(taken[label] == 1)})
                 for label in (1.0, 0.0))
    held = F.row_number().over(Window.partitionBy("label").orderBy(by_hash, "doc_id")) % 4 == 2
    return good.union(bad).withColumn("held", held).select(
        "doc_id", "label", "weight", (~F.col("held") | F.col("only")).alias("known"), (F.col("held") | F.col("only")).alias("held"))


def score_quality(documents: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 0.95,
                  accept_from: float = 0.5, max_labelled: int = 5000, pool_share: float = 0.05,
                  keep_document: bool = False) -> DataFrame:
    """doc_id, text_score and page_score (log-odds of each view), score and accepted.

    With ``keep_document`` the whole row of the document comes first instead of its id, as the
    struct ``document``, so that its columns may have any names.
    ``labels`` has doc_id and quality (1 good, 0 bad)."""
    labelled = labelled_sample(documents, labels, max_labelled)
    if labelled is None:
        none = F.lit(None).cast("double")
        return documents.select(F.struct("*").alias("document") if keep_document else F.col("doc_id"), none.alias("text_score"), none.alias("page_score"),
                                F.lit(1.0).alias("score"), F.lit(True).alias("accepted"))
    labelled = stored(labelled, "training-ids")
    ids = [r["doc_id"] for r in labelled.select("doc_id").collect()]  # at most 2 * max_labelled
    in_pool = F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.lit(1_000_000)) < int(pool_share * 1_000_000)
    rows = stored(with_views(documents.where(in_pool | F.col("doc_id").isin(ids))).drop("document")
                  .join(F.broadcast(labelled), "doc_id", "left").fillna(1.0, "weight"), "training-rows")
    # As few tasks as the rows are worth: every fit goes over them many times.
    rows = rows.coalesce(max(4, rows.count() // 10_000))
    known, held, unknown = rows.where("known"), rows.where("held"), rows.where("label is null")

    views = ("text_view", "page_view")
    training = {view: known for view in views}
    for _ in range(rounds):
        models = {view: fit_view(view, training[view]) for view in views}
        for view, other in (views, views[::-1]):
            p = vector_to_array(f"{view}_p")[1]
            confident = models[view].transform(unknown).where((p >= sure) | (p <= 1 - sure))
            training[other] = known.unionByName(confident.withColumn("label", F.round(p)).select(known.columns))
    models = [fit_view(view, training[view]) for view in views]

    def both(rows: DataFrame) -> DataFrame:
        for model in models:
            rows = model.transform(rows)
        rows = rows.withColumns({"text_score": log_odds("text_view"), "page_score": log_odds("page_view")})
        return VectorAssembler(inputCols=["text_score", "page_score"], outputCol="scores").transform(rows)

    calibration = fitted(LogisticRegression(featuresCol="scores", labelCol="label", weightCol="weight", regParam=0.001), both(held))
    scored = calibration.transform(both(with_views(documents)))
    return (scored.select("document" if keep_document else "doc_id", "text_score", "page_score", vector_to_array("probability")[1].alias("score"))
            .withColumn("accepted", F.col("score") >= accept_from))
