"""Logistic regression that predicts loan offer acceptance from features known before the call."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from tablewright.filesystem import join_path
from tablewright.functions.columns import explode_rows
from tablewright.functions.values import finite_or_null, null_safe_equals
from tablewright.operators.shaping import create_literal_df
from tablewright.parallel import run_concurrently
from tablewright.plans.bank import FLAG_TRUE_VALUES
from tablewright.scratch import materialize
from tablewright.sources.files import save_parquet, write_table
from tablewright.sources.inputs import read_input, read_table
from tablewright.sources.schemas import BANK_MARKETING

CATEGORICAL_FEATURES = [
    "job",
    "marital",
    "education",
    "credit_default",
    "mortgage",
    "contact_month",
    "previous_outcome",
]

NUMERIC_FEATURES = [
    "age",
    "number_contacts",
    "previous_campaign_contacts",
    "cons_price_idx",
    "euribor_three_months",
]

# Numeric features are clipped to these quantiles of the training data and scaled to [-2, 2].
RANGE_QUANTILES = [0.005, 0.995]

# Scaled features are rounded so that similar clients aggregate into one training row.
NUMERIC_FEATURE_DECIMALS = 1

# Feature hashing handles unseen categories and unbounded cardinality without special cases.
NUM_HASHED_FEATURES = 512

# Total L2 penalty for the dataset, so its effect weakens as the data grows.
REGULARIZATION_STRENGTH = 4.0

# Newton's method (IRLS) converges in about six iterations.
MAX_ITERATIONS = 10

# Split by client rather than by row to avoid leakage between the training and holdout sets.
HOLDOUT_MODULUS = 5

# Probabilities are binned for the ROC curve to avoid sorting every row.
NUM_SCORE_BINS = 10_000


def with_labels(results: DataFrame) -> DataFrame:
    """Add the ``accepted`` label and a ``held_out`` flag for rows excluded from training."""
    accepted = null_safe_equals(
        col("campaign_outcome"), FLAG_TRUE_VALUES["campaign_outcome"]
    )
    held_out = col("client_id") % HOLDOUT_MODULUS == 0
    return results.withColumns({"held_out": held_out, "accepted": accepted})


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model to rows with an ``accepted`` label.

    Rows with identical features are aggregated into one weighted row before fitting. Iterations
    therefore do not rescan the input, and their cost per input row falls as the data grows.
    """
    feature_exprs = _build_feature_exprs(train_df)
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    scaler = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=list(feature_exprs), outputCol="_x", numFeatures=NUM_HASHED_FEATURES
    )
    agg_exprs = avg(col("accepted").cast("double")).alias("label"), count("*").alias(
        "weight"
    )
    weighted_df = materialize(
        scaler.transform(train_df).groupBy(*feature_exprs).agg(*agg_exprs)
    )
    hashed_df = hasher.transform(weighted_df).select("_x", "label", "weight")

    features_df = hashed_df.unionByName(
        _create_smoothing_examples(train_df.sparkSession)
    ).persist()
    try:
        regression = GeneralizedLinearRegression(
            family="binomial",
            featuresCol="_x",
            weightCol="weight",
            predictionCol="probability",
            regParam=REGULARIZATION_STRENGTH
            / features_df.agg(F.sum("weight")).first()[0],
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
        )
        return PipelineModel([scaler, hasher, regression.fit(features_df)])
    finally:
        features_df.unpersist()


def score(model: PipelineModel, clients: DataFrame) -> DataFrame:
    """Add the predicted acceptance ``probability`` to each row."""
    return model.transform(clients).select(*clients.columns, "probability")


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the row count, acceptance rate, mean predicted probability and ROC AUC."""
    score_bins = predictions.groupBy(
        F.round(col("probability") * NUM_SCORE_BINS).alias("level")
    ).agg(
        count_if("accepted").alias("yes"),
        count_if(~col("accepted")).alias("no"),
        F.sum("probability").alias("expected"),
    )
    positives, negatives = col("yes"), col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return score_bins.withColumn("wins", positives * negatives_below).agg(
        zeroifnull(row_count).alias("rows"),
        try_divide(F.sum(positives), row_count).alias("accepted_share"),
        try_divide(F.sum("expected"), row_count).alias("mean_probability"),
        try_divide(F.sum("wins"), pair_count).alias("area_under_roc"),
    )


def run_training(spark: SparkSession, campaign_path: str, output_dir: str) -> DataFrame:
    """Train and save the loan model, score every row and report metrics on the holdout set."""
    labeled_df = with_labels(
        read_input(spark, campaign_path, BANK_MARKETING, position="row_id")
    )
    model = train(labeled_df.filter(~col("held_out")))

    def write_scores() -> DataFrame:
        output_columns = ["row_id", "client_id", "held_out", "accepted", "probability"]
        scores = score(model, labeled_df).select(*output_columns)
        scores = save_parquet(scores, join_path(output_dir, "scores.parquet"))
        metrics = evaluate_model(scores.filter("held_out"))
        write_table(metrics, join_path(output_dir, "quality", "held_out.csv"))
        return scores

    def save_model() -> None:
        model.write().overwrite().save(join_path(output_dir, "model"))

    return run_concurrently(spark, write_scores, save_model)[0]


def run_scoring(
    spark: SparkSession, model_path: str, clients_path: str, output_path: str
) -> None:
    """Score the clients of a future campaign with a saved loan model."""
    schema = BANK_MARKETING.only("client_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    predictions = score(
        PipelineModel.load(str(model_path)), read_table(spark, clients_path, schema)
    )
    write_table(predictions.select("client_id", "probability"), output_path)


def _build_feature_exprs(train_df: DataFrame) -> dict[str, str]:
    """Build SQL feature expressions that embed the fitted ranges and are saved with the model.

    IDs and call duration are deliberately excluded from the features.
    """
    quantiles = [
        percentile_approx(finite_or_null(col(name)), RANGE_QUANTILES)
        for name in NUMERIC_FEATURES
    ]
    feature_exprs = {name: f"lower(trim({name}))" for name in CATEGORICAL_FEATURES}
    for name, bounds in zip(NUMERIC_FEATURES, train_df.agg(*quantiles).first()):
        low, high = bounds or (0.0, 0.0)
        is_finite = f"abs(double({name})) < double('inf')"
        scaled = f"(least(greatest({name}, {low}D), {high}D) - ({low}D)) / {high - low or 1.0}D"
        feature_exprs[name] = (
            f"if({is_finite}, round(4 * {scaled} - 2, {NUMERIC_FEATURE_DECIMALS}), NULL)"
        )
        feature_exprs[f"{name}_missing"] = f"if({is_finite}, 0D, 1D)"
    # Add a quadratic term because younger and older clients accept more often than middle-aged ones.
    feature_exprs["age_squared"] = f"pow({feature_exprs['age']}, 2)"
    return {f"_{name}": expr for name, expr in feature_exprs.items()}


def _create_smoothing_examples(spark: SparkSession) -> DataFrame:
    """Create low-weight synthetic rows in which the label and every feature vary.

    They keep the coefficients finite when the training data is empty or has a single class. They
    also avoid a singular matrix: Spark does not regularize constant features like unused hash slots.
    """
    examples = explode_rows(
        {"value": value, "label": label} for value in (0.0, 1.0) for label in (0.0, 1.0)
    )
    features = array_to_vector(array_repeat("value", NUM_HASHED_FEATURES)).alias("_x")
    return create_literal_df(spark, examples).select(
        features, "label", lit(0.01).alias("weight")
    )
