"""Predict a product's fair price from its release year, screen size, color and specification.

Feature effects are multiplicative, so the model is a ridge regression on a log scale. Examples
with large residuals are down-weighted, because a few mistyped prices would otherwise bias every
coefficient.

Feature hashing lets the model use every feature without building a vocabulary. The ridge penalty
does not grow with the training set, so it mainly shrinks the coefficients of rare features.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    concat,
    lit,
    sinh,
    transform,
)

from gleanery.operators.ordered import exact_medians
from gleanery.plans.catalog.pages import release_year, screen_size
from gleanery.plans.catalog.specs import configurations, spec_token
from gleanery.plans.models import load_model, save_model
from gleanery.session import stage
from gleanery.sources.store import Store

MODEL_NAME = "price"

# The ridge penalty is equivalent to this many pseudo-observations in which a feature has no effect.
_RIDGE_PRIOR_WEIGHT = 0.25
# Log-scale residuals at which an example gets half weight, for the initial and final fits.
_ROUGH_TOLERANCE, _FINE_TOLERANCE = 1.0, 0.2


def product_features(valid_pages: DataFrame) -> DataFrame:
    """Return each product's current `price` and `features`, with `held_out` marking the holdout set."""
    attribute_tokens = (
        concat(lit(f"{name}="), value)
        for name, value in (
            ("year", release_year()),
            ("size", screen_size()),
            ("color", "color"),
        )
    )
    spec_tokens = coalesce(transform("specs", spec_token), array())
    return configurations(
        valid_pages, "price", "release_text", "screen", "color"
    ).select(
        "id_num",
        col("id_num").rlike(r"[0-9]\z").alias("held_out"),
        "price",
        concat(array(*attribute_tokens), spec_tokens).alias("features"),
    )


def fit(
    training: DataFrame, median_price: float, num_features: int = 1 << 16
) -> PipelineModel:
    """Fit the model on `features` and `price`. Features hash into `num_features` buckets and may collide.

    Rows are partitioned and sorted deterministically first, because the solver's sums depend on order.
    """
    encoder = HashingTF(
        numFeatures=num_features, binary=True, inputCol="features", outputCol="vector"
    )
    reg_param = _RIDGE_PRIOR_WEIGHT / training.count()
    training = training.repartition("id_num").sortWithinPartitions("id_num")
    # asinh behaves like log for typical prices but is also defined for zero and negative values.
    examples = encoder.transform(training).withColumn("label", asinh("price"))
    regression = LinearRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
    )
    initial_fit = regression.fit(
        _weight_examples(examples, asinh(lit(median_price)), _ROUGH_TOLERANCE)
    )
    final_fit = regression.fit(
        _weight_examples(
            initial_fit.transform(examples), col("prediction"), _FINE_TOLERANCE
        )
    )
    return PipelineModel([encoder, final_fit])


def _weight_examples(
    examples: DataFrame, expected: Column, tolerance: float
) -> DataFrame:
    weight = 1 / (1 + ((col("label") - expected) / tolerance) ** 2)
    return examples.select("vector", "label", weight.alias("weight"))


def predict(products: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_price`, rounded to the cent. Features unknown to the model have no effect."""
    predicted_price = F.round(sinh("prediction"), 2).alias("predicted_price")
    return model.transform(products).select(*products.columns, predicted_price)


def train_price_model(valid_pages: DataFrame, store: Store) -> DataFrame:
    """Train and save the model, score all products with the saved copy, and return `price_predictions`.

    Also writes `price_model_quality`, with the median absolute error on the training and holdout sets
    for both the model and a baseline that always predicts the median training price.
    """
    products = stage(product_features(valid_pages))
    training = products.where(~col("held_out"))
    baseline = exact_medians(training, [], "price").first()["median"]
    with store.commit() as commit:
        if baseline is None:
            scored = products.withColumn("predicted_price", lit(None).cast("double"))
        else:
            save_model(commit, MODEL_NAME, fit(training, baseline))
            scored = predict(products, load_model(commit, MODEL_NAME))
        predictions = commit.replace("price_predictions", scored.drop("features"))
        commit.replace(
            "price_model_quality", _evaluate_predictions(predictions, baseline)
        )
    return predictions


def _evaluate_predictions(predictions: DataFrame, baseline: float | None) -> DataFrame:
    estimates = {
        "model_error": col("predicted_price"),
        "baseline_error": lit(baseline).cast("double"),
    }
    errors = predictions.withColumns(
        {
            name: F.round(F.abs(estimate - col("price")), 2)
            for name, estimate in estimates.items()
        }
    ).unpivot("held_out", list(estimates), "measure", "error")
    return (
        exact_medians(errors, ["held_out", "measure"], "error")
        .groupBy("held_out", col("count").alias("products"))
        .pivot("measure", list(estimates))
        .max("median")
    )
