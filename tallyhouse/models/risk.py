"""A logistic regression risk model that is trained once and scores from its saved weights."""

import math
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_local_df
from tallyhouse.sources.tables import SnapshotTable

# Feature limit of Spark's GeneralizedLinearRegression. Each one-hot encoded category counts as a feature.
_MAX_INPUTS = 4096

# Light L2 regularisation keeps weights finite for rare categories and small samples.
_L2_PENALTY = 0.002

# Weights are rounded to remove floating-point noise caused by summation order across tasks.
_DECIMAL_PLACES = 6

_WEIGHTS_SCHEMA = (
    "intercept double, by_number map<string, double>, by_category map<string, double>"
)
_METRICS_SCHEMA = (
    "examples bigint, positives bigint, brier_score double, area_under_roc double"
)


class RiskModel:
    """Logistic regression for a boolean `label`, using `numeric_cols` and an optional `category_col`.

    Each category in the training data, including null, gets its own weight. Unseen categories contribute zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        numeric_cols: Sequence[str],
        category_col: str | None = None,
    ):
        self.numbers = list(numeric_cols)
        self.category = category_col
        self.weights = SnapshotTable(spark, path)

    def fit(self, examples: DataFrame) -> None:
        """Train on labelled examples and save the weights, or only the smoothed base rate if a class is missing."""
        num_rows, num_positives = examples.agg(
            F.count("*"), F.count_if("label")
        ).first()
        base_log_odds = math.log((num_positives + 1) / (num_rows - num_positives + 1))
        categories = self._categories(examples) if self.category else []
        intercept, *weights = (
            self._regress(examples, categories)
            if 0 < num_positives < num_rows
            else [base_log_odds]
        )
        params = (
            intercept,
            dict(zip(self.numbers, weights)),
            dict(zip(categories, weights[len(self.numbers) :])),
        )
        self.weights.commit(
            create_local_df(examples.sparkSession, [params], _WEIGHTS_SCHEMA)
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a `probability` column using the latest saved weights."""
        params = self.weights.read().first()
        log_odds = F.lit(params.intercept)
        for name, weight in sorted(params.by_number.items()):
            log_odds += F.col(name) * weight
        if params.by_category:
            category_weight = F.get(
                F.lit(list(params.by_category.values())),
                self._position(list(params.by_category)),
            )
            log_odds += F.coalesce(category_weight, F.lit(0.0))
        return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))

    def _regress(self, examples: DataFrame, categories: list[str]) -> list[float]:
        """Fit the regression and return the intercept, numeric feature weights and category weights, in order."""
        input_cols = self.numbers
        if len(categories) > 1:
            indexed = examples.withColumn("position", self._position(categories))
            encoder = OneHotEncoder(
                inputCol="position", outputCol="categories", dropLast=False
            )
            examples = encoder.fit(indexed).transform(indexed)
            input_cols = [*input_cols, "categories"]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(examples)
        training = assembled.select("features", F.col("label").cast("double")).persist()
        try:
            model = GeneralizedLinearRegression(
                family="binomial", regParam=_L2_PENALTY
            ).fit(training)
        finally:
            training.unpersist()
        return [
            round(float(weight), _DECIMAL_PLACES)
            for weight in (model.intercept, *model.coefficients.toArray())
        ]

    def _categories(self, examples: DataFrame) -> list[str]:
        limit = _MAX_INPUTS - len(self.numbers)
        category_rows = (
            examples.select(self._category_name()).distinct().take(limit + 1)
        )
        if len(category_rows) > limit:
            raise ValueError(
                f"{self.category} has more than {limit} values, which are too many for a category."
            )
        return sorted(name for (name,) in category_rows)

    def _position(self, categories: list[str]) -> Column:
        return (
            F.array_position(F.lit(categories), self._category_name()).cast("int") - 1
        )

    def _category_name(self) -> Column:
        return F.coalesce(F.col(self.category).cast("string"), F.lit(""))


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the counts, Brier score and ROC AUC for predictions with a non-null `label`."""
    labelled = scored.filter(F.col("label").isNotNull()).select(
        F.col("label").cast("double"), "probability"
    )
    error = F.col("probability") - F.col("label")
    num_rows, num_positives, brier = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1), F.avg(error * error)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(labelled) if 0 < num_positives < num_rows else None
    return create_local_df(
        scored.sparkSession, [(num_rows, num_positives, brier, auc)], _METRICS_SCHEMA
    )
