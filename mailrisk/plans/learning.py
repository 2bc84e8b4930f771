"""Models fitted on analyst labels: a phishing classifier and re-fitted rule weights.

Both train with Spark ML (distributed L-BFGS over the labelled rows) on the
scored corpus, holding out every labelled message whose id is divisible by
``HOLDOUT_MODULUS`` so that the fit can be judged on messages it never saw.
The scored corpus is checkpointed once, because training and scoring both read it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.plans.analysis import corpus_analyses
from mailrisk.plans.labels import current_analyst_labels
from mailrisk.session import checkpointed, work_dir

HOLDOUT_MODULUS = 5
N_RULES = len(config.RULE_NAMES)
RULE_COLUMNS = tuple(f"rule_{i}" for i in range(1, N_RULES + 1))


def is_training(message_id: Column) -> Column:
    """Labelled messages used for fitting; the rest are held out."""
    return message_id % HOLDOUT_MODULUS != 0


def rule_flags(analyses: DataFrame) -> list[Column]:
    """One 0/1 column per rule, in catalog order, from the verdict array."""
    def fired(rule_no: int) -> Column:
        return F.exists("detection_results", lambda v: (v["rule_no"] == rule_no) & v["triggered"])

    return [fired(i).cast("double").alias(RULE_COLUMNS[i - 1]) for i in range(1, N_RULES + 1)]


def model_rows(analyses: DataFrame) -> DataFrame:
    """Per message: rule flags, fixed-weight fired total and score, as doubles."""
    return analyses.select(
        "message_id", *rule_flags(analyses),
        F.col("fired_weight").cast("double").alias("fired_weight"),
        F.col("score").cast("double").alias("score"))


def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of messages whose current label is phish or legit, with ``label`` 1.0 or 0.0."""
    current = labels.where(F.col("label").isin("phish", "legit")).select(
        "message_id", (F.col("label") == "phish").cast("double").alias("label"))
    return rows.join(current, "message_id")


def scored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of the whole corpus, written once to the checkpoint folder."""
    work_dir(spark)
    return checkpointed(model_rows(corpus_analyses(spark, data_dir)))


CLASSIFIER_FEATURES = RULE_COLUMNS + ("score",)


def train_classifier(training: DataFrame, reg_param: float = 0.01):
    """Logistic regression on the rule flags and the fixed score."""
    assembler = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="features")
    model = LogisticRegression(regParam=reg_param, featuresCol="features", labelCol="label") \
        .fit(assembler.transform(training))
    return assembler, model


def has_both_labels(training: DataFrame) -> bool:
    """Whether there is anything to learn: phish as well as legitimate messages."""
    return training.select("label").distinct().count() == 2


def phish_probabilities(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``(message_id, p_phish)`` for every row, from a model fitted on the training labels.

    Without training labels of both kinds the fixed score, as a share of 100, stands in.
    """
    training = labelled(rows, labels).where(is_training(F.col("message_id")))
    if not has_both_labels(training):
        return rows.select("message_id", (F.col("score") / 100).alias("p_phish"))
    assembler, model = train_classifier(training)
    scored = model.transform(assembler.transform(rows))
    return scored.select("message_id", vector_to_array("probability")[1].alias("p_phish"))


def phish_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of phishing for every scored message, learned from analyst labels."""
    rows = scored_corpus(spark, data_dir)
    return phish_probabilities(rows, current_analyst_labels(spark, data_dir))


def fit_rule_weights(training: DataFrame, reg_param: float = 0.01,
                     catalog: tuple[tuple[str, int], ...] = config.RULE_CATALOG) -> list[float]:
    """Non-negative weights for the rules in catalog order, summing to the catalog's total.

    A logistic regression with coefficients bounded below by zero is fitted on
    the rule flags and the fixed-weight fired total. The total's coefficient
    ``a`` carries the fixed weights, so rule ``r`` weighs ``b_r + a * W_r``:
    regularisation pulls the fit towards the fixed weights rather than towards
    zero. With no signal at all the fixed weights are returned.
    """
    fixed = [float(w) for _, w in catalog][:N_RULES]
    inputs = list(RULE_COLUMNS) + ["fired_weight"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, featuresCol="features", labelCol="label",
                            lowerBoundsOnCoefficients=Matrices.dense(1, len(inputs), [0.0] * len(inputs)))
    coef = lr.fit(assembler.transform(training)).coefficients.toArray()
    raw = [max(float(coef[i]) + float(coef[-1]) * fixed[i], 0.0) for i in range(N_RULES)]
    total = sum(raw)
    if total <= 0:
        return fixed
    scale = sum(fixed) / total
    return [w * scale for w in raw]


def learned_weights(spark: SparkSession, rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``(rule_no, name, weight)`` fitted on the training labels; the fixed weights without labels of both kinds."""
    training = labelled(rows, labels).where(is_training(F.col("message_id")))
    weights = fit_rule_weights(training) if has_both_labels(training) else [float(w) for _, w in config.RULE_CATALOG]
    return spark.createDataFrame(
        [(i, n, w) for i, (n, w) in enumerate(zip(config.RULE_NAMES, weights), start=1)],
        "rule_no int, name string, weight double")


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """New non-negative weights for the fifteen rules, fitted on analyst labels."""
    rows = scored_corpus(spark, data_dir)
    return learned_weights(spark, rows, current_analyst_labels(spark, data_dir))
