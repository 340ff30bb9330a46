"""Dataset splitting, training and evaluation for the churn model."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.classification import is_binary
from driftloom.functions.conditions import holds
from driftloom.operators.conversion import cast_columns
from driftloom.operators.evaluation import evaluate_binary_scores
from driftloom.operators.logistic import (
    LOGISTIC_MODEL_SCHEMA,
    LogisticModel,
    fit_logistic,
)
from driftloom.operators.positions import split_at_random
from driftloom.plans.churn.features import MATRIX_FEATURES, SNAPSHOT, ChurnEncodings
from driftloom.scratch import materialize
from driftloom.sources.outputs import (
    output_folder,
    read_records,
    records_to_dataframe,
    write_output,
)
from driftloom.sources.tables import read_table

MODEL_FEATURES = (*MATRIX_FEATURES, "n_support_calls")
# A small L2 penalty keeps the weights of collinear features finite on a small sample.
RIDGE_PENALTY = 1e-3
THREE_WAY_SHARES = {"train": 70, "val": 15, "test": 15}
HOLDOUT_SHARES = {"train": 80, "test": 20}


@dataclass(frozen=True)
class ChurnModel:
    """A classifier together with the encodings that it was trained on."""

    encodings: ChurnEncodings
    classifier: LogisticModel

    @classmethod
    def train(
        cls, subscribers: DataFrame, folder: str, as_of: date = SNAPSHOT
    ) -> "ChurnModel":
        """Fit encodings and classifier on only these labelled rows, and save both to ``folder``."""
        encodings = ChurnEncodings.fit(subscribers, folder)
        examples = _cast_features_to_double(encodings.with_features(subscribers, as_of))
        examples = materialize(examples.select(*MODEL_FEATURES, "churn"))
        classifier = fit_logistic(
            examples, MODEL_FEATURES, "churn", RIDGE_PENALTY, tolerance=1e-4
        )
        weights = records_to_dataframe(
            subscribers.sparkSession, [classifier], LOGISTIC_MODEL_SCHEMA
        )
        write_output(folder, "classifier", weights)
        return cls(encodings, classifier)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnModel":
        """Load the model saved by :meth:`train`."""
        path = f"{folder}/classifier"
        [classifier] = read_records(spark, path, LogisticModel, LOGISTIC_MODEL_SCHEMA)
        return cls(ChurnEncodings.load(spark, folder), classifier)

    def score(
        self, subscribers: DataFrame, *columns: str, as_of: date = SNAPSHOT
    ) -> DataFrame:
        """Return ``columns`` and ``churn_probability``, even for rows with missing features."""
        examples = _cast_features_to_double(
            self.encodings.with_features(subscribers, as_of)
        )
        return examples.select(
            *columns, self.classifier.probability().alias("churn_probability")
        )


def _cast_features_to_double(df: DataFrame) -> DataFrame:
    return cast_columns(df, dict.fromkeys(MODEL_FEATURES, "double"))


@job
def train_val_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shares: Mapping[str, float] = THREE_WAY_SHARES,
    seed: int = 42,
) -> DataFrame:
    """Randomly assign subscribers to exact-size splits, and write each with features and label."""
    subscribers = read_table(spark, data_dir, "subscribers")
    assigned = split_at_random(subscribers, "customer_id", shares, seed)
    splits = write_output(
        output_folder(spark, out_dir), "subscriber_sets", assigned, ["split"]
    )
    return splits.select("customer_id", "split", "churn")


@job
def churn_model_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 99
) -> DataFrame:
    """Train a churn model on 80% of labelled subscribers, evaluate on the rest and score all rows.

    The model is saved with its encodings, alongside its cross-entropy and AUC on the holdout
    set.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    folder = output_folder(spark, out_dir)
    has_label = holds(is_binary("churn"))
    labelled = split_at_random(
        subscribers.filter(has_label), "customer_id", HOLDOUT_SHARES, seed
    )
    unlabelled = subscribers.filter(~has_label).withColumn("split", F.lit("unlabeled"))
    all_subscribers = labelled.unionByName(unlabelled)

    model = ChurnModel.train(
        all_subscribers.filter("split = 'train'"), f"{folder}/churn_model"
    )
    scored = model.score(all_subscribers, "customer_id", "split", "churn")
    scores = write_output(folder, "churn_scores", scored)
    metrics = evaluate_binary_scores(
        scores.filter("split = 'test'"), "churn_probability", "churn"
    )
    write_output(folder, "holdout_quality", metrics)
    return scores
