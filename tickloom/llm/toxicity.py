"""A toxicity classifier trained by weak supervision.

1. Labelling functions (word lists, patterns, and lexicons mined from any labelled documents) vote
   on the whole corpus.
2. A label model estimates the labelling functions' accuracies and correlations from the votes.
3. A linear classifier over words and stems is fitted to that model's probabilities. It also learns
   abusive terms that no labelling function covers but that co-occur with ones they do cover.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tickloom.llm import batches
from tickloom.llm.corpus import MAX_LABELS, sample_labels, staged, sample_by_hash
from tickloom.llm.expressions import null_to_empty
from tickloom.llm.label_model import LabelModel, fit_label_model
from tickloom.llm.terms import (
    TermHits,
    TermBatch,
    aggregate_labelled_hits,
    select_predictive_terms,
)
from tickloom.llm.voters import (
    LABELLING_FUNCTIONS,
    Lexicon,
    LabellingFunction,
    mine_lexicons,
    apply_labelling_functions,
)

#: Limited because a count is collected to the driver for every observed vote pattern.
MAX_LABELLING_FUNCTIONS = 22

# Minimum precision for a term to enter a mined lexicon, and to be used as a classifier feature.
_MINED_PRECISION, _FEATURE_PRECISION = 0.6, 0.5
# Labels rounded to multiples of this sum exactly, so the model does not depend on row order.
_LABEL_STEP = 2.0**-20
_ITERATIONS = 400
_LEARNING_RATE = 0.2
# Regularization of term weights: L1 drops redundant terms, and L2 keeps the weights finite.
_LASSO, _RIDGE = 0.3, 0.01


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_logits(hits: TermHits, weights: np.ndarray, num_texts: int) -> np.ndarray:
    """Return the logit for each text. The last weight is the intercept."""
    return weights[-1] + np.bincount(
        hits.texts, hits.strengths * weights[hits.terms], num_texts
    )


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per term followed by the intercept, with the labelling functions used in training."""

    voters: Sequence[LabellingFunction]
    label_model: LabelModel
    terms: Sequence[bytes]
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null is scored as an empty string."""
        terms, weights = self.terms, self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _compute_logits(TermBatch(texts).hits(terms), weights, len(texts))
                )
            )

        return batches.make_text_udf(score_texts, "double")(text)


def _fit_weights(
    hits: TermHits, doc_counts: np.ndarray, label_sums: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit a logistic regression on soft labels using Adam, with non-negative term weights."""
    weights, first_moment, second_moment = np.zeros((3, num_terms + 1))
    for iteration in range(1, _ITERATIONS + 1):
        errors = (
            doc_counts * _sigmoid(_compute_logits(hits, weights, len(doc_counts)))
            - label_sums
        )
        term_gradients = np.bincount(
            hits.terms, errors[hits.texts] * hits.strengths, num_terms
        )
        # One non-toxic pseudo-document without terms keeps the intercept well defined.
        intercept_gradient = errors.sum() + _sigmoid(weights[-1])
        gradient = np.append(
            term_gradients + _LASSO + _RIDGE * weights[:-1], intercept_gradient
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - iteration / _ITERATIONS)
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        weights[:-1] = weights[:-1].clip(0)
    return weights


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `text`, with the mean of its non-null `label` values."""
    grouped_by_text = docs.groupBy(null_to_empty("text").alias("text"))
    return staged(grouped_by_text.agg(avg("label").alias("label")), "distinct-texts")


def _add_mined_lexicons(
    labelling_fns: Sequence[LabellingFunction], examples: DataFrame
) -> list[LabellingFunction]:
    """Add lexicons mined from documents that are labelled toxic but missed by existing lexicons."""
    is_lexicon = np.array([isinstance(fn, Lexicon) for fn in labelling_fns])

    def get_gold_labels(batch: pa.RecordBatch, _: TermBatch) -> np.ndarray:
        return batch["label"].to_numpy()

    def label_false_negatives(
        batch: pa.RecordBatch, term_batch: TermBatch
    ) -> np.ndarray:
        return get_gold_labels(batch, term_batch) * (
            apply_labelling_functions(term_batch, labelling_fns) @ is_lexicon == 0
        )

    candidates = select_predictive_terms(examples, get_gold_labels, _MINED_PRECISION)
    hits, _, label_sums = aggregate_labelled_hits(
        examples.filter("label > 0"), label_false_negatives, candidates
    )
    labelling_fns = [*labelling_fns, *mine_lexicons(candidates, hits, label_sums)]
    if len(labelling_fns) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELLING_FUNCTIONS} voters are allowed, the mined ones included"
        )
    return labelling_fns


def _fit_label_model_on_docs(
    docs: DataFrame, labelling_fns: Sequence[LabellingFunction]
) -> LabelModel:
    bit_positions = np.arange(len(labelling_fns))
    vote_pattern_udf = batches.make_text_udf(
        lambda texts: pa.array(
            apply_labelling_functions(TermBatch(texts), labelling_fns)
            @ (1 << bit_positions)
        ),
        "long",
    )
    votes_df = docs.select(
        vote_pattern_udf("text").alias("votes"), F.round("label").alias("label")
    )
    pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return fit_label_model(patterns[:, None] >> bit_positions & 1, counts, labels)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_labels: int = MAX_LABELS,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs`, some of which may have a `toxic` value of 0 or 1 in `labels`.

    At most `max_labels` labels are used to mine lexicons and to anchor the label model, which is
    fitted on the votes for all documents. The classifier is fitted on a hash-based sample of about
    `max_examples` documents, with missing labels inferred by the label model. Its features are all
    predictive terms in that sample, with no cap on their number, plus all lexicon terms.

    Null labels are ignored. With no labels, training relies on the predefined labelling functions.
    Null texts are treated as empty. Duplicate texts each contribute votes, but are deduplicated for
    feature selection and weight fitting; otherwise their ordinary words would be learned as
    abusive. A model fitted on no documents scores nothing as toxic.
    """
    docs = docs.select("doc_id", "text")
    sampled_labels = sample_labels(labels, "toxic", max_labels)
    labelling_fns = _add_mined_lexicons(
        labelling_fns, _deduplicate_texts(docs.join(sampled_labels, "doc_id"))
    )
    docs = docs.join(sampled_labels, "doc_id", "left")
    label_model = _fit_label_model_on_docs(docs, labelling_fns)

    def infer_labels(batch: pa.RecordBatch, term_batch: TermBatch) -> np.ndarray:
        gold_labels = batch["label"].to_numpy(zero_copy_only=False)
        soft_labels = np.where(
            np.isnan(gold_labels),
            label_model.posteriors(
                apply_labelling_functions(term_batch, labelling_fns)
            ),
            gold_labels,
        )
        return np.round(soft_labels / _LABEL_STEP) * _LABEL_STEP

    train_df = _deduplicate_texts(sample_by_hash(docs, "doc_id", max_examples))
    lexicon_terms = {
        term for fn in labelling_fns if isinstance(fn, Lexicon) for term in fn.terms
    }
    terms = sorted(
        lexicon_terms.union(
            select_predictive_terms(train_df, infer_labels, _FEATURE_PRECISION)
        )
    )
    weights = _fit_weights(
        *aggregate_labelled_hits(train_df, infer_labels, terms), len(terms)
    )
    return ToxicityModel(labelling_fns, label_model, terms, weights)
