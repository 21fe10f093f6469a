"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions vote on every document. If labeled documents are available,
   additional lexicons of discriminative words and stems are mined from them, in any language.
2. A generative label model estimates the accuracies and correlations of the labeling functions
   from their votes on the full corpus, and assigns each document a probability of being toxic.
3. A logistic regression is trained on these soft labels, also on the full corpus. It weights
   individual terms, including many that no labeling function covers, and is the only model used
   for scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.label_model import LabelModel, fit_label_model
from tillbook.llm.minhash import build_shingle_sets
from tillbook.llm.toxicity_voters import SEED_LEXICONS, LabelingFunctions, extract_terms
from tillbook.llm.words import (
    PLAIN_TRANSLATION,
    iter_chunk_slices,
    split_batches,
    split_words,
)
from tillbook.llm.workers import ship_package
from tillbook.plans.joins import broadcast_if_small, join_groups
from tillbook.plans.scratch import (
    materialize,
    materialize_with_metrics,
    shuffle_cleanup,
    create_scratch_path,
    scratch_scope,
)

# Terms are ranked by the lower confidence bound of their odds ratio at this z-score. Terms reaching
# the first threshold become features, and those reaching the second are also added to a lexicon.
_MIN_Z_SCORE = 2.5
_MIN_FEATURE_ODDS_RATIO = 2
_MIN_LEXICON_ODDS_RATIO = 8
_DEDUP_SHINGLE_WORDS = 8
_UNKNOWN_LABEL = -1
# The storage schema of Spark ML's VectorUDT. Type 0 denotes a sparse vector.
_VECTOR_SCHEMA = (
    "struct<type: byte, size: int, indices: array<int>, values: array<double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability, based only on `text`. Null is treated as empty."""

        def score_chunk(texts: pa.Array) -> np.ndarray:
            signals = self.voters.examine(texts)
            sums = np.bincount(
                signals.texts,
                signals.values * self.weights[signals.features],
                len(texts),
            )
            return (1 + np.tanh((sums + self.intercept) / 2)) / 2

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
                )
            )

        return score(_sanitize_text(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` with a toxicity score below `threshold`, unchanged."""
        ship_package(docs.sparkSession)
        return docs.filter(self.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_labels: int = 40_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` and optional `labels` (`doc_id`, `toxic`).

    Up to `max_labels` labels are sampled by a hash of `doc_id`, and up to `max_terms` terms are
    mined from them. The labeling functions, label model and classifier use every document.

    Null texts are treated as empty, and long texts are not truncated. Labels that are null, are not
    0 or 1, or match no document are ignored; conflicting labels resolve to toxic. Without labels,
    only the seed lexicons and patterns provide supervision. Duplicate rows are each counted, and
    other columns are never read. If `docs` is empty, the model scores every text close to 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    with scratch_scope(), shuffle_cleanup(spark):
        sampled_labels = materialize(
            labels.filter("double(toxic) IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labels)
        )
        texts = docs.select("doc_id", _sanitize_text("text").alias("text"))
        texts = texts.join(
            broadcast_if_small(sampled_labels, max_labels), "doc_id", "left"
        )
        labeling_fns = _mine_labeling_functions(
            texts.filter("label IS NOT NULL"), max_terms
        )
        examples = _extract_votes_and_features(
            texts.fillna({"label": _UNKNOWN_LABEL}), labeling_fns
        )
        label_model, posteriors, example_count = _estimate_label_posteriors(
            examples, len(labeling_fns.names)
        )
        if not example_count:
            return ToxicityModel(
                labeling_fns, label_model, np.zeros(labeling_fns.feature_count), -20.0
            )
        weights, intercept = _train_classifier(
            join_groups(examples, posteriors, ["votes", "label"]), example_count
        )
    return ToxicityModel(labeling_fns, label_model, weights, intercept)


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _mine_labeling_functions(
    labeled_docs: DataFrame, max_terms: int
) -> LabelingFunctions:
    """Extend the seed labeling functions with terms strongly associated with toxic documents."""
    # Drop near-duplicates, or every rare word in a repeated toxic text would look predictive.
    duplicate_groups = labeled_docs.groupBy(
        F.arrow_udf(_compute_minhash, "long")("text"), "label"
    )
    term_counts, metrics = materialize_with_metrics(
        duplicate_groups.agg(F.min("text").alias("text"))
        .select("text", "label")
        .mapInArrow(_count_terms, "term string, toxic long, uses long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")),
        odds=F.expr(
            "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(uses - toxic), 0) + 1)"
        ),
    )
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    z = _MIN_Z_SCORE
    margin = z * F.sqrt(toxic_count * (1 - toxic_count / total_count) + z**2 / 4)
    wilson_bound = (toxic_count + z**2 / 2 - margin) / (total_count + z**2)
    top_terms = (
        term_counts.select(
            "term", (wilson_bound / (1 - wilson_bound) / metrics["odds"]).alias("odds")
        )
        .filter(F.col("odds") >= _MIN_FEATURE_ODDS_RATIO)
        .orderBy(F.desc("odds"), "term")
        .limit(max_terms)
        .collect()
    )
    lexicon_terms = [
        term for term, odds in top_terms if odds >= _MIN_LEXICON_ODDS_RATIO
    ]
    mined_lexicons = {
        "learned words": [term for term in lexicon_terms if not term.endswith("*")],
        "learned stems": [term for term in lexicon_terms if term.endswith("*")],
    }
    return LabelingFunctions(
        SEED_LEXICONS | mined_lexicons, [term for term, _ in top_terms]
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash value per text. Near-duplicates usually get the same value."""
    minhashes = []
    for chunk in iter_chunk_slices(texts):
        sets = build_shingle_sets(texts[chunk], _DEDUP_SHINGLE_WORDS)
        minhashes.append(
            np.append(sets.shingles, 0)[sets.bounds[:-1]] * (np.diff(sets.bounds) > 0)
        )
    return pa.array(np.concatenate(minhashes))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic counts of distinct (document, word) pairs."""
    for batch in split_batches(batches):
        words = split_words(batch["text"], PLAIN_TRANSLATION)
        vocabulary, indices = words.distinct()
        pairs = pa.array(words.text_numbers << 32 | indices).unique().to_numpy()
        indices = pairs & 0xFFFFFFFF
        is_toxic = batch["label"].to_numpy()[pairs >> 32] == 1
        total_counts = np.bincount(indices, minlength=len(vocabulary))
        toxic_counts = np.bincount(indices[is_toxic], minlength=len(vocabulary))
        for terms in extract_terms(vocabulary):
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "uses": total_counts}
            ).drop_null()


def _extract_votes_and_features(
    texts: DataFrame, labeling_fns: LabelingFunctions
) -> DataFrame:
    """Materialize each document's `label`, `votes` bitmask and `features` vector."""

    def featurize_chunk(batch: pa.Array) -> pa.StructArray:
        signals = labeling_fns.examine(batch)
        offsets = np.searchsorted(signals.texts, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        vectors = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), labeling_fns.feature_count, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, signals.features.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, signals.values),
        }
        votes = signals.votes @ (1 << np.arange(len(labeling_fns.names)))
        columns = {
            "votes": votes,
            "features": pa.record_batch(vectors).to_struct_array(),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(f"struct<votes: long, features: {_VECTOR_SCHEMA}>")
    def featurize(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize_chunk(batch[chunk]) for chunk in iter_chunk_slices(batch)]
        )

    path = f"{create_scratch_path(texts.sparkSession, 'examples')}/rows"
    featurized = texts.select("label", featurize("text").alias("found"))
    featurized.select("label", "found.*").write.parquet(path)
    schema = (
        StructType()
        .add("label", "integer")
        .add("votes", "long")
        .add("features", VectorUDT())
    )
    return texts.sparkSession.read.schema(schema).parquet(path)


def _estimate_label_posteriors(
    examples: DataFrame, labeling_fn_count: int
) -> tuple[LabelModel, DataFrame, int]:
    """Return the fitted label model, each vote pattern's `posterior` and the example count.

    The number of patterns is bounded by the number of labeling functions, not by corpus size.
    """
    patterns = examples.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    bitmasks, labels, counts = (column.to_numpy() for column in patterns.columns)
    votes = bitmasks[:, None] >> np.arange(labeling_fn_count) & 1
    model = fit_label_model(
        votes, counts, np.where(labels == _UNKNOWN_LABEL, np.nan, labels)
    )
    posterior = np.where(labels == _UNKNOWN_LABEL, model.posterior(votes), labels)
    posteriors = examples.sparkSession.createDataFrame(
        pa.table(
            {
                "votes": bitmasks,
                "label": labels,
                "posterior": posterior.clip(1e-4, 1 - 1e-4),
            }
        )
    )
    return model, broadcast_if_small(posteriors, len(bitmasks)), int(counts.sum())


def _train_classifier(
    examples: DataFrame, example_count: int
) -> tuple[np.ndarray, float]:
    """Minimize expected log loss by training on both labels per example, weighted by posterior."""
    both_labels = "stack(2, 1, posterior, 0, 1 - posterior) AS (label, weight)"
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / example_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(examples.selectExpr("features", both_labels))
    return model.coefficients.toArray(), model.intercept
