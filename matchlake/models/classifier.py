"""Logistic regression training, persistence and evaluation shared by all the predictive models.

Examples have a zero-based ``label`` and a ``held_out`` flag. Held-out examples are scored and evaluated, but
never trained on. The baseline predicts the smoothed class frequencies of the training set for every example.

The optimiser makes dozens of passes over its input, so training examples are first binned and counted in a
single pass. The optimiser runs on that weighted table, whose size does not depend on the data volume. The
model is saved as a list of weights and applied to unbinned examples as a native column expression.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    from_json,
    get,
    lit,
    log,
    pmod,
    rint,
    xxhash64,
)

from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import null_to_zero
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.sources.store import Draft, Store, Version

logger = logging.getLogger(__name__)

EVALUATION = "evaluation"

# Number of feature-hashing slots per categorical input. Each slot has a weight, which is zero if it is unused.
_CATEGORY_SLOTS = 2048

# Fraction of the baseline blended into each prediction to keep probabilities strictly between 0 and 1.
_BASELINE_WEIGHT = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A logistic regression classifier with ``classes`` outcomes.

    ``inputs`` maps each input column to its bin width for training, or to ``None`` for no binning.
    ``features`` are numeric expressions of roughly unit scale derived from the inputs, and ``categories`` lists
    the categorical inputs.
    """

    inputs: dict[str, float | None]
    features: dict[str, Column]
    categories: Sequence[str] = ()
    classes: int = 2
    prior_precision: float = 1.0

    def _terms(self) -> dict[str, Column]:
        return {
            f"_term_{index}": feature.cast("double")
            for index, feature in enumerate(self.features.values())
        }

    def _slots(self) -> dict[str, Column]:
        return {
            f"_slot_{name}": pmod(xxhash64(name), lit(_CATEGORY_SLOTS))
            for name in self.categories
        }

    def _fit(self, bins: DataFrame, num_examples: int) -> dict:
        terms, slots = self._terms(), self._slots()
        bins, block_sizes = bins.withColumns(terms | slots), [1 + len(terms)]
        one_hot_cols = [f"{slot}_indicator" for slot in slots]
        if slots:
            encoder = OneHotEncoder(
                inputCols=list(slots), outputCols=one_hot_cols, dropLast=False
            ).fit(bins)
            bins, block_sizes = (
                encoder.transform(bins),
                block_sizes + encoder.categorySizes,
            )
        assembled = VectorAssembler(
            inputCols=[*terms, *one_hot_cols], outputCol="features"
        ).transform(bins)
        # L2 regularisation as a fixed Gaussian prior: it stabilises rare categories and weakens as the data grows.
        lr = LogisticRegression(
            weightCol="count",
            regParam=self.prior_precision / num_examples,
            standardization=False,
        )
        model = lr.fit(assembled.select("label", "count", "features"))
        weights = np.column_stack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
        )
        if self.classes == 2:
            weights = np.vstack([np.zeros_like(weights), weights])
        term_weights, *slot_weights = (
            block.tolist() for block in np.hsplit(weights, np.cumsum(block_sizes)[:-1])
        )
        return {
            "features": list(self.features),
            "weights": term_weights,
            "slot_weights": slot_weights,
        }

    def train(
        self, train_set: DataFrame, draft: Draft, baseline_from: DataFrame | None = None
    ) -> None:
        """Fit and save the model. If any class is missing from the training set, save only the baseline.

        If the training set is augmented, pass the original examples as ``baseline_from``.
        """
        binned_inputs = [
            (
                col(name)
                if step is None
                else rint(col(name).cast("double") / step) * step
            ).alias(name)
            for name, step in self.inputs.items()
        ]
        bins = checkpoint_to_shared_dir(
            train_set.groupBy("label", *binned_inputs).count()
        )
        counts = dict(bins.groupBy("label").sum("count").collect())
        baseline_counts = (
            counts
            if baseline_from is None
            else dict(baseline_from.groupBy("label").count().collect())
        )
        smoothed_total = sum(baseline_counts.values()) + self.classes
        model = {
            "baseline": [
                (baseline_counts.get(label, 0) + 1) / smoothed_total
                for label in range(self.classes)
            ]
        }
        if len(counts) == self.classes:
            model.update(self._fit(bins, sum(counts.values())))
        draft.notes["model"] = f"{draft.new_folder('model')}.json"
        draft.root.create_text(draft.notes["model"], json.dumps(model))

    def predict(self, df: DataFrame, model_version: Version) -> DataFrame:
        """Add ``chances``, an array of class probabilities predicted by a saved model."""
        model = load_model(model_version)
        if "weights" not in model:
            return df.withColumn("chances", lit(model["baseline"]))
        terms, slots = self._terms(), self._slots()

        def log_odds(label: int) -> Column:
            linear = " + ".join(
                f"{weight!r}D * {term}"
                for weight, term in zip(model["weights"][label], ["1", *terms])
            )
            tables = (
                from_json(lit(json.dumps(table[label])), "array<double>")
                for table in model["slot_weights"]
            )
            return sum(
                (null_to_zero(get(table, slot)) for table, slot in zip(tables, slots)),
                expr(linear),
            )

        odds = {f"_odds_{label}": exp(log_odds(label)) for label in range(self.classes)}
        total_odds = expr(" + ".join(odds))
        probabilities = (
            (1 - _BASELINE_WEIGHT) * col(name) / total_odds
            + _BASELINE_WEIGHT * class_prior
            for name, class_prior in zip(odds, model["baseline"])
        )
        scored = (
            df.withColumns(terms | slots)
            .withColumns(odds)
            .withColumn("chances", array(*probabilities))
        )
        return scored.drop(*terms, *slots, *odds)

    def fit_and_score(
        self, examples: DataFrame, store: Store, leaks_label: Column | None = None
    ) -> DataFrame:
        """Train and publish a model with its evaluation, and score all examples with the saved model.

        ``leaks_label`` flags examples whose features reveal their label. They are excluded from the evaluation.
        """
        with store.publish() as draft:
            train_set = examples.filter(~col("held_out"))
            is_evaluable = lit(True) if leaks_label is None else ~leaks_label
            self.train(
                train_set,
                draft,
                None if leaks_label is None else train_set.filter(is_evaluable),
            )
            scored = self.predict(examples, draft)
            evaluate(scored.filter(col("held_out") & is_evaluable), draft)
        return scored


def load_model(model_version: Version) -> dict:
    """Load a saved model: its ``baseline`` and, if it was fitted, the ``weights`` of each class, intercept first.

    ``slot_weights`` holds the hash slot weights for each categorical input and class.
    """
    return json.loads(model_version.root.read_text(model_version.notes["model"]))


def is_held_out(modulus: int = 5) -> Column:
    """Flag holdout rows. The split is by match, because actions within a match are not independent."""
    return (col("match_id") % modulus == 0).alias("held_out")


def evaluate(scored: DataFrame, draft: Draft) -> None:
    """Store and log the mean log loss of the model and the baseline on the labelled rows."""

    def log_loss(probabilities: Column) -> Column:
        return avg(-log(get(probabilities, col("label"))))

    metrics = scored.filter(all_not_null("label")).agg(
        count("*").alias("held_out_rows"),
        log_loss(col("chances")).alias("log_loss"),
        log_loss(lit(load_model(draft)["baseline"])).alias("baseline_log_loss"),
    )
    draft.notes[EVALUATION] = metrics.first().asDict()
    logger.info("Model in %s: %s", draft.root.uri, draft.notes[EVALUATION])
