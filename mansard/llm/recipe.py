"""Configuration and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm.mixing import Mixture, fit_mixture
from mansard.llm.ordinal import fit_ordinal_model
from mansard.queries.inputs import table

# Ordinal grades derived from a label's quality and toxic flags.
JUNK, TOXIC, CLEAN = range(3)

# Every source contains every language, so domains are languages, predicted from the text.
DOMAIN_COLUMN = "lang"
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.18, "es": 0.13}
# Maximum number of labelled documents used to train the domain classifier, sampled by ID hash.
MAX_DOMAIN_EXAMPLES = 100_000

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map each label to a grade, or to null if a missing flag makes the grade ambiguous."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def score_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Score ``docs`` with a model trained on the labelled documents in ``folder``.

    Documents that are likely to be clean are flagged as ``kept``.
    """
    model = fit_ordinal_model(
        table(spark, folder, "documents"),
        labels_to_ratings(table(spark, folder, "labels")),
    )
    return model.rate(docs, min_grade=CLEAN)


def build_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> Mixture:
    """Fit the largest mixture of ``docs`` that needs no oversampling.

    The domain classifier is trained on documents labelled ``quality == 1``.
    """
    quality_ids = (
        table(spark, folder, "labels").filter(F.col("quality") == 1).select("doc_id")
    )
    sampled_ids = quality_ids.orderBy(F.xxhash64("doc_id")).limit(MAX_DOMAIN_EXAMPLES)
    training_df = table(spark, folder, "documents").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    training_df = training_df.select("text", F.col(DOMAIN_COLUMN).alias("domain"))
    return fit_mixture(docs, training_df, DOMAIN_WEIGHTS)
