"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. A classifier that
only separates Spanish from Portuguese can focus on the features that distinguish them, and grouping by
family needs far fewer classifiers than training one for every pair of languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.batches import to_binary_array, arrow_udf_columns
from tradelake.llm.words import SPACE, split_words

UNDETERMINED = "und"
NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 13
NUM_FEATURES = 2**FEATURE_BITS
TEXTS_PER_MATRIX = 32
SAMPLE_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 120
# Sigmoid slope for converting a margin to a probability: 0.5 at the decision boundary, 0.98 at a margin of 1.
MARGIN_SLOPE = 4.0

# ISO 639-1 codes of closely related languages, by family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}


def extract_ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of unit-norm feature vectors: the square roots of each text's hashed byte n-gram frequencies."""
    for start in range(0, len(texts), TEXTS_PER_MATRIX):
        words = split_words(
            pc.utf8_lower(texts[start : start + TEXTS_PER_MATRIX]), NON_LETTER_BYTES
        )
        offsets = words.starts[words.offsets]
        # Left-pad each text with spaces so that no n-gram spans two texts.
        padding = max(NGRAM_BYTES) - 1
        data = np.insert(
            np.frombuffer(words.data, np.uint8), np.repeat(offsets, padding), SPACE
        )
        ngrams = np.ndarray(len(data) - padding, "<u4", data, strides=1).copy()
        row_offsets = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint32) << FEATURE_BITS,
            np.diff(offsets) + padding,
        )
        hashes = (
            ((ngrams << 32 - 8 * size) + size) * 0x9E3779B1 for size in NGRAM_BYTES
        )
        flat_indices = np.concatenate(
            [row_offsets | (hashed >> 32 - FEATURE_BITS) for hashed in hashes]
        )
        counts = (
            np.bincount(flat_indices, minlength=(len(offsets) - 1) * NUM_FEATURES)
            .astype(np.float32)
            .reshape(-1, NUM_FEATURES)
        )
        yield np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 4.0, max_epochs: int = 40
) -> np.ndarray:
    """Fit a linear SVM on unit-norm rows by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Uses balanced class weights and hinge loss, which limits the influence of mislabelled examples.
    """
    upper_bounds = (
        cost
        * len(labels)
        / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    )
    weights = np.zeros(features.shape[1], np.float32)
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    labels = labels.tolist()
    upper_bounds = upper_bounds.tolist()
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            alpha = min(
                max(alphas[i] + 1 - labels[i] * float(features[i] @ weights), 0.0),
                upper_bounds[i],
            )
            if step := alpha - alphas[i]:
                weights += step * labels[i] * features[i]
                alphas[i], max_step = alpha, max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages grouped by family, and one ``weights`` column per class pair in ``contests``."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    @staticmethod
    def contests(
        families: Sequence[Sequence[str]],
    ) -> list[tuple[Sequence[str], Sequence[str]]]:
        """Return each classifier's (positive, negative) languages: family pairs, then pairs within each family."""
        language_pairs = (
            pair
            for family in families
            for pair in combinations([[language] for language in family], 2)
        )
        return [*combinations(families, 2), *language_pairs]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and its score, P(family) * P(language | family)."""
        class_counts = [len(self.families), *map(len, self.families)]
        # Round so that floating-point noise cannot break ties.
        margins = (features @ self.weights).round(4)
        family_margins, *language_margins = np.split(
            margins, np.cumsum([n * (n - 1) // 2 for n in class_counts]), axis=1
        )
        family_preds, scores = _one_vs_one_vote(family_margins, len(self.families))
        languages = np.empty(len(features), object)
        for family_idx, family in enumerate(self.families):
            mask = family_preds == family_idx
            language_preds, language_scores = _one_vs_one_vote(
                language_margins[family_idx][mask], len(family)
            )
            languages[mask] = np.array(family, object)[language_preds]
            scores[mask] *= language_scores
        return languages, scores.round(4)


def _one_vs_one_vote(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and its probability from pairwise coupling (Price et al., 1995).

    The class with the most votes wins. Ties are broken by higher probability, then lower class index.
    """
    pairwise_margins, (i, j) = np.zeros(
        (len(margins), num_classes, num_classes)
    ), np.triu_indices(num_classes, 1)
    pairwise_margins[:, i, j], pairwise_margins[:, j, i] = margins, -margins
    probabilities = 1 / np.exp(-MARGIN_SLOPE * pairwise_margins).sum(axis=2)
    predictions = ((pairwise_margins > 0).sum(axis=2) + probabilities / 2).argmax(
        axis=1
    )
    return predictions, probabilities[np.arange(len(predictions)), predictions]


def has_letter(text: Column) -> Column:
    """Check whether the text contains a Unicode letter. Returns false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _sample_training_features(
    labelled_df: DataFrame, language_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Featurize up to ``sample_size`` distinct texts per ``language``, with their hash-order rank in ``place``."""

    def featurize(texts: pa.Array) -> dict:
        data = np.concatenate(
            [matrix.astype(np.float16) for matrix in extract_ngram_features(texts)]
        )
        return {
            "features": to_binary_array(
                data, np.arange(len(texts) + 1) * data.strides[0]
            ).cast(pa.binary())
        }

    # Pre-filter by hash to slightly above the sample size to avoid shuffling or sorting all of a language's texts.
    fractions = F.create_map(
        *(
            F.lit(entry)
            for language, count in language_counts.items()
            for entry in (language, 1.25 * sample_size / count)
        )
    )
    sampled_df = labelled_df.filter(
        F.shiftrightunsigned("draw", 11) / 2**53 < fractions[F.col("language")]
    ).distinct()
    sampled_df = sampled_df.withColumns(
        arrow_udf_columns(featurize, "features binary", F.make_valid_utf8("text"))
    ).drop("text")
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.shiftrightunsigned("draw", 11), "draw")
    )
    return sampled_df.withColumn("place", rank).filter(F.col("place") <= sample_size)


def train_language_model(
    documents_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on up to ``sample_per_language`` full texts for each language in ``label_col``.

    Each SVM is fitted in its own task, on roughly that many texts per class. Rows with a null or ``und`` label,
    or with no letters in their text, are ignored, and texts are deduplicated. If no training rows remain, the
    model is empty. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = documents_df.select(
        F.col(label_col).cast("string"), text_col, F.xxhash64(text_col)
    ).toDF("language", "text", "draw")
    labelled_df = labelled_df.filter(
        (F.col("language") != UNDETERMINED) & has_letter(F.col("text"))
    )
    language_counts = dict(
        labelled_df.groupBy("language")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col!r} has more than {MAX_LANGUAGES} values; is it a column of languages?"
        )

    family_by_language = {
        language: f"family {name}"
        for name, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(language_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, f"language {language}"), []
        ).append(language)
    class_pairs = LanguageModel.contests(list(languages_by_family.values()))
    model = LanguageModel(
        list(languages_by_family.values()),
        np.zeros((NUM_FEATURES, len(class_pairs)), np.float32),
    )
    if not class_pairs:
        return model

    def fit_classifier(examples: pa.Table) -> pa.Table:
        sort_indices = pc.sort_indices(
            examples, [("draw", "ascending"), ("language", "ascending")]
        ).to_numpy()
        features = np.empty((len(examples), NUM_FEATURES), np.float32)
        for feature_row, source_idx in zip(features, sort_indices):
            feature_row[:] = np.frombuffer(
                examples["features"][source_idx].as_buffer(), np.float16
            )
        weights = fit_linear_svm(features, examples["sign"].to_numpy()[sort_indices])
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    assignments = [
        {
            "contest": pair_idx,
            "language": language,
            "sign": sign,
            "quota": -(-sample_per_language // len(class_languages)),
        }
        for pair_idx, class_pair in enumerate(class_pairs)
        for class_languages, sign in zip(class_pair, (1, -1))
        for language in class_languages
    ]
    assignments = documents_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    training_df = _sample_training_features(
        labelled_df, language_counts, sample_per_language
    ).join(F.broadcast(assignments), "language")
    training_df = training_df.filter(F.col("place") <= F.col("quota")).repartition(
        len(class_pairs), "contest"
    )
    for pair_idx, weights in (
        training_df.groupBy("contest")
        .applyInArrow(fit_classifier, "contest bigint, weights binary")
        .collect()
    ):
        model.weights[:, pair_idx] = np.frombuffer(weights, np.float32)
    return model


def _prediction_columns(text: Column, model: LanguageModel) -> dict[str, Column]:
    if not model.families:
        return {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}

    def predict_batch(texts: pa.Array) -> dict:
        languages, scores = map(
            np.concatenate, zip(*map(model.predict, extract_ngram_features(texts)))
        )
        return {
            "lang_pred": pc.if_else(
                texts.is_valid(), pa.array(languages, pa.string()), UNDETERMINED
            ),
            "score": pc.if_else(texts.is_valid(), scores, 0.0),
        }

    valid_text = F.when(has_letter(text), F.make_valid_utf8(text))
    return arrow_udf_columns(
        predict_batch, "lang_pred string, score double", valid_text
    )


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, predicted solely from each document's full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
    All other texts get one of the model's languages, with ties broken alphabetically.
    """
    return documents_df.withColumns(_prediction_columns(F.col(text_col), model))


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: any trained language) with at least ``min_score``.

    Rows are returned unchanged. Texts with no letters are always dropped; an empty model keeps all other rows.
    """
    if not model.families:
        return documents_df.filter(has_letter(F.col(text_col)))
    language, score = _prediction_columns(F.col(text_col), model).values()
    is_target_language = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return documents_df.filter(is_target_language & (score >= min_score))
