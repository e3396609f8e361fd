"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Besides a fixed list of insults, the features use a lexicon learned from the labels. Featurising an
example with a lexicon it contributed to would leak its label and make the trees overfit to the lexicon.
Features are therefore computed out of fold: each example uses the lexicon learned from the other folds.
Two thirds of the folds are then used to train the trees, and the rest to calibrate them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.llm.batches import batch_ranges_by_bytes
from pestle.llm.rows import sample_labelled_docs, pack_rows, unpack_rows, text_or_empty
from pestle.llm.toxicity_features import (
    FEATURES,
    SLICE_BYTES,
    Lexicon,
    build_feature_matrix,
)
from pestle.llm.toxicity_lexicon import learn_lexicons
from pestle.storage import Scratch

FOLDS = 6
CALIBRATION_FOLDS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, classifier and calibration model fitted by :func:`fit_toxicity`."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    trees: int = 20,
    seed: int = 0,
) -> ToxicityModel | None:
    """Fit a toxicity model on ``labels`` with ``doc_id`` and ``toxic`` (0 or 1), using only the text as input.

    Trains on a seeded sample of at most ``max_examples`` labelled documents; see
    :func:`~pestle.llm.rows.sample_labelled_docs` for null and duplicate labels. The lexicon holds at most
    ``max_terms`` terms. Returns None unless there are both toxic and clean examples.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_examples, seed)
    text_hash = F.xxhash64(F.lit(seed), "text")
    with_folds = sample.withColumns(
        {
            "draw": text_hash,
            "fold": F.pmod(text_hash, F.lit(FOLDS)),
            "text": F.make_valid_utf8("text"),
        }
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(with_folds, "toxicity-examples")
        counts = {
            (fold, label): count
            for fold, label, count in examples.groupBy("fold", "label")
            .count()
            .collect()
        }
        if {label for _, label in counts} != {0, 1}:
            return None
        toxic_rate = sum(count for (_, label), count in counts.items() if label) / sum(
            counts.values()
        )
        *out_of_fold_lexicons, lexicon = learn_lexicons(
            examples, FOLDS, toxic_rate, max_terms
        )
        features = _build_features(
            examples, F.col("text"), out_of_fold_lexicons, F.col("fold")
        )
        features_df = scratch.store(
            examples.select("draw", "fold", "label", features.alias("features")),
            "features",
        )
        # At most ``max_examples`` small rows. A single sorted partition makes the fit deterministic.
        features_df = features_df.coalesce(1).sortWithinPartitions("draw")

        train_df = calibration_df = features_df
        both_splits_have_both_labels = (
            len({(fold < CALIBRATION_FOLDS, label) for fold, label in counts}) == 4
        )
        if both_splits_have_both_labels:
            is_calibration_fold = F.col("fold") < CALIBRATION_FOLDS
            train_df, calibration_df = features_df.filter(
                ~is_calibration_fold
            ), features_df.filter(is_calibration_fold)
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            maxBins=128,
            minInstancesPerNode=2,
            stepSize=0.2,
            seed=seed,
        )
        gbt_model = gbt.fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        return ToxicityModel(
            lexicon, gbt_model, isotonic.fit(gbt_model.transform(calibration_df))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the calibrated probability that the text is toxic, without a shuffle.

    Null and empty texts are scored as texts without words. Rows are scored independently, so ids and
    duplicates do not matter. If ``model`` is None, every score is 0.
    """
    return unpack_rows(_apply_model(docs, model), {"score": "score"})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, *, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged and including duplicates."""
    return unpack_rows(_apply_model(docs, model).filter(F.col("score") < threshold))


def _apply_model(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    if model is None:
        return pack_rows(docs, score=F.lit(0.0))
    packed_df = pack_rows(
        docs,
        features=_build_features(
            docs, F.make_valid_utf8(text_or_empty()), [model.lexicon], F.lit(0)
        ),
    )
    return model.calibration.transform(model.trees.transform(packed_df))


def _build_features(
    df: DataFrame, text: Column, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Build the feature vector of each text using the lexicon at ``lexicon_index``."""
    lexicons_broadcast = df.sparkSession.sparkContext.broadcast(
        [(lexicon.terms, lexicon.evidence) for lexicon in lexicons]
    )

    @F.arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for row_slice in batch_ranges_by_bytes(texts, SLICE_BYTES):
            indices = lexicon_indices[row_slice].to_numpy()
            for index in np.unique(indices):
                mask = indices == index
                matrix[row_slice][mask] = build_feature_matrix(
                    texts[row_slice].filter(mask),
                    Lexicon(*lexicons_broadcast.value[index]),
                )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
        )

    return array_to_vector(toxicity_features(text, lexicon_index))
