"""Toxicity scores from gradient-boosted trees, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_to_parquet, spread
from aislewise.llm.batching import BLOCK_SIZE, apply_kernel, sanitize_text
from aislewise.llm.kernels import tone
from aislewise.llm.rows import bounded_sample, pack_rows, unpack_rows

REJECT_THRESHOLD = 0.7
N_FOLDS = 5

# Thresholds for adding a term to the lexicon: the minimum fraction of its documents that are toxic, and the
# minimum log-likelihood ratio against the overall toxic rate.
MIN_PRECISION = 0.8
MIN_EVIDENCE = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, gradient-boosted trees over the dense ``tone.FEATURES``, and a probability calibrator.

    Scores depend only on the text. If the labels have fewer than two classes, no trees are trained and every
    text gets the smoothed ``base_rate``.
    """

    base_rate: float
    lexicon: tone.Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 50_000,
        n_trees: int = 15,
        max_depth: int = 3,
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` rows of ``labels_df``, which has ``doc_id`` and ``toxic`` columns.

        Null ids and labels are ignored. Examples are deduplicated by id and by text, and are toxic if any of
        their labels is. Features use out-of-fold lexicons to avoid target leakage, so terms are as predictive in
        training as they will be on unseen text. One fold is held out from the trees for calibration.
        """
        label_agg = F.max((F.col("toxic").cast("double") > 0).cast("int")).alias(
            "label"
        )
        doc_labels_df = (
            labels_df.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(label_agg)
        )
        doc_labels_df = checkpoint_to_parquet(
            doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
        )
        examples_df = checkpoint_to_parquet(
            spread(
                docs_df.select("doc_id", sanitize_text().alias("text"))
                .join(
                    F.broadcast(bounded_sample(doc_labels_df, "doc_id", max_examples)),
                    "doc_id",
                )
                .groupBy(F.xxhash64("text").alias("key"), "text")
                .agg(F.max("label").alias("label")),
                "key",
            ).withColumn("fold", F.pmod("key", F.lit(N_FOLDS)))
        )
        fold_label_counts = {
            (fold, label): n
            for fold, label, n in examples_df.groupBy("fold", "label").count().collect()
        }
        base_rate = (
            sum(n * label for (_, label), n in fold_label_counts.items()) + 1
        ) / (sum(fold_label_counts.values()) + 2)
        if len({label for fold, label in fold_label_counts if fold}) < 2:
            return cls(base_rate)

        *out_of_fold_lexicons, lexicon = _fit_lexicons(
            examples_df, fold_label_counts, max_terms
        )
        fold_dfs = [
            examples_df.filter(F.col("fold") == fold).select(
                "key", "fold", "label", _build_features(out_of_fold_lexicon)
            )
            for fold, out_of_fold_lexicon in enumerate(out_of_fold_lexicons)
        ]
        # The feature table is small and bounded, and boosting makes many short passes, so a single file is fastest.
        features_df = checkpoint_to_parquet(
            reduce(DataFrame.union, fold_dfs).repartition(1).sortWithinPartitions("key")
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, maxBins=128, seed=0
        )
        gbt_model = classifier.fit(features_df.filter(F.col("fold") > 0))
        holdout_df = gbt_model.transform(features_df.filter(F.col("fold") == 0)).select(
            _toxicity_probability(), "label"
        )
        # Anchor the calibration curve at (0, 0) and (1, 1), however small the holdout set is.
        anchors_df = docs_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", "int(id)"
        )
        return cls(
            base_rate,
            lexicon,
            gbt_model,
            IsotonicRegression(featuresCol="vote").fit(holdout_df.union(anchors_df)),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``toxicity``, the probability that the full ``text`` is toxic. Null is treated as empty.

        All input rows (including duplicates) and columns are preserved. No shuffle is needed.
        """
        return unpack_rows(self._scored(docs_df), toxicity=F.col("prediction"))

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unpack_rows(
            self._scored(docs_df).filter(F.col("prediction") < threshold)
        )

    def _scored(self, docs_df: DataFrame) -> DataFrame:
        if self.trees is None:
            return pack_rows(docs_df, F.lit(self.base_rate).alias("prediction"))
        uncalibrated_df = self.trees.transform(
            pack_rows(docs_df, _build_features(self.lexicon))
        )
        return self.calibration.transform(
            uncalibrated_df.select("doc", _toxicity_probability())
        )


def _fit_lexicons(
    examples_df: DataFrame,
    fold_label_counts: dict[tuple[int, int], int],
    max_terms: int,
) -> list[tone.Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    count_cols = {key: f"n_{key[0]}_{key[1]}" for key in fold_label_counts}
    terms = apply_kernel(tone.distinct_terms, "text", "array<string>")
    count_aggs = [
        F.count_if((F.col("fold") == f) & (F.col("label") == y)).alias(name)
        for (f, y), name in count_cols.items()
    ]
    terms_df = examples_df.select("fold", "label", terms.alias("terms"))
    term_counts_df = (
        terms_df.select("fold", "label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
    )

    def score_term(held_out_fold: int) -> Column:
        keys_by_label = [
            [
                key
                for key in fold_label_counts
                if key[0] != held_out_fold and key[1] == label
            ]
            for label in (0, 1)
        ]
        class_totals = [
            sum(fold_label_counts[key] for key in keys) + 1 for keys in keys_by_label
        ]
        n_clean, n_toxic = (
            sum((F.col(count_cols[key]) for key in keys), F.lit(0))
            for keys in keys_by_label
        )
        llr = sum(
            F.when(
                n > 0, n * F.log(n / (n_clean + n_toxic) * sum(class_totals) / total)
            ).otherwise(0)
            for n, total in zip((n_clean, n_toxic), class_totals)
        )
        return F.when(
            (n_toxic >= MIN_PRECISION * (n_clean + n_toxic)) & (llr >= MIN_EVIDENCE),
            llr,
        ).otherwise(0.0)

    score_cols = [f"without_{fold}" for fold in range(N_FOLDS + 1)]
    term_scores_df = term_counts_df.select(
        "term", *(score_term(fold).alias(name) for fold, name in enumerate(score_cols))
    )
    max_score = F.greatest(*score_cols)
    top_terms = (
        term_scores_df.filter(max_score > 0)
        .orderBy(max_score.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return [
        tone.Lexicon(top_terms["term"].combine_chunks(), top_terms[name].to_numpy())
        for name in score_cols
    ]


def _build_features(lexicon: tone.Lexicon) -> Column:
    feature_array = apply_kernel(
        partial(tone.features, lexicon=lexicon),
        sanitize_text(),
        "array<double>",
        2 * BLOCK_SIZE,
    )
    return array_to_vector(feature_array).alias("features")


def _toxicity_probability() -> Column:
    return vector_to_array(F.col("probability"))[1].alias("vote")
