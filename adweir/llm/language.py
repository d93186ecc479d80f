"""Language identification using unigram models that marginalize over all segmentations.

Each language has its own distribution over a shared, fixed subword vocabulary, fitted by
expectation-maximization. The forward algorithm computes a text's likelihood under each language, so
no language is penalized because the vocabulary's default segmentation fits another better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.lattice import Lattice, PieceMatcher
from adweir.llm.staging import stored
from adweir.llm.texts import (
    TokenizedTexts,
    apply_in_slices,
    slice_batches,
    sanitize_text,
)
from adweir.llm.vocabulary import PieceVocabulary

UNDETERMINED = "und"

# Probability mass spread uniformly in every language, so an unseen subword favours none of them.
_SMOOTHING_WEIGHT = 0.01
_SAMPLING_RANGE = 1 << 53


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probs` has shape (languages, subwords)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    matcher: PieceMatcher

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language (`lang_pred`) and its posterior (`score`).

        The posterior includes a uniform background model, so text unlike any trained language
        scores low. Ties go to the first language by name. Returns `und` with score 0 if the text is
        null or has no letters, or if the model has no trained languages.
        """
        return apply_in_slices(
            self._identify, sanitize_text(text), "lang_pred string, score double"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        lattice = Lattice(words.distinct, self.matcher)
        models = [*self.log_probs, _uniform_log_probs(self.log_probs.shape[1])]
        scores = np.array(
            [words.totals(lattice.log_likelihoods(model)) for model in models]
        )
        scores[:-1] += self.log_priors[:, None]
        scores -= np.logaddexp.reduce(scores)
        # Reuse the background model's row for `und` from here on.
        scores[-1] = -np.inf
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        posterior = np.exp(scores[best_idx, np.arange(len(best_idx))])
        return pa.StructArray.from_arrays([labels, posterior], ["lang_pred", "score"])


def fit_languages(
    train_df: DataFrame,
    vocab: PieceVocabulary,
    *,
    sample_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a language identification model on the rows that have both `text` and `lang`.

    Languages with more than `sample_per_language` distinct texts are downsampled by hash to about
    that many. Duplicates count once in both the sample and the priors, so they cannot dominate a
    language's training data. Only a language-by-subword table is collected to the driver.
    """
    labelled_df = train_df.select("lang", sanitize_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    text_counts = dict(
        labelled_df.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    languages = sorted(text_counts)
    matcher = PieceMatcher(vocab.spellings)
    log_probs = np.tile(_uniform_log_probs(len(vocab.spellings)), (len(languages), 1))
    if languages:
        fractions = [
            min(1.0, sample_per_language / text_counts[lang]) for lang in languages
        ]
        sample_df = stored(_sample_by_language(labelled_df, languages, fractions))
        for _ in range(iterations):
            log_probs = _run_em_step(sample_df, matcher, log_probs)
    priors = [text_counts[lang] / sum(text_counts.values()) for lang in languages]
    return LanguageModel(languages, np.log(priors), log_probs, matcher)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, even with a null or duplicate id.

    See `LanguageModel.identify`.
    """
    return docs.select("doc_id", model.identify().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least `min_score` for a trained language.

    If the model has no trained languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    return docs.filter(
        model.identify()["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _uniform_log_probs(size: int) -> np.ndarray:
    return np.full(size, -np.log(size))


def _sample_by_language(
    df: DataFrame, languages: list[str], fractions: list[float]
) -> DataFrame:
    language_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    normalized_hash = (
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    sample_df = df.filter(normalized_hash < F.get(F.lit(fractions), language_idx))
    return sample_df.select(language_idx.alias("language"), "text").distinct()


def _run_em_step(
    sample_df: DataFrame, matcher: PieceMatcher, log_probs: np.ndarray
) -> np.ndarray:
    run_e_step = partial(_compute_expected_counts, matcher, log_probs)
    expected_counts = sample_df.mapInArrow(
        run_e_step, "language bigint, piece bigint, uses double"
    )
    totals = expected_counts.groupBy("language", "piece").sum("uses").toArrow()
    language, piece, total = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(log_probs.shape)
    counts[language, piece] = total
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT / counts.shape[1])


def _compute_expected_counts(
    matcher: PieceMatcher, log_probs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(log_probs.shape)
    for batch in slice_batches(batches):
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words = TokenizedTexts.of(pc.utf8_lower(texts))
            lattice = Lattice(words.distinct, matcher)
            counts[language] += lattice.expected_counts(
                log_probs[language], words.occurrences()
            )
    language, piece = counts.nonzero()
    yield pa.record_batch(
        {"language": language, "piece": piece, "uses": counts[language, piece]}
    )
