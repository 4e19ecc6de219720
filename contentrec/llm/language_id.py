"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each code bit has a logistic classifier over hashed byte n-grams.
Prediction uses loss-weighted decoding: it picks the codeword with the lowest loss, weighting each bit by its
reliability for that language (Escalera, Pujol and Radeva, 2010). This tolerates a few misclassified bits.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.batches import lengths_to_offsets, slice_by_cost
from contentrec.llm.rows import packed, unpacked
from contentrec.llm.settings import prefer_small_arrow_batches, release_freed_memory
from contentrec.operators.skew import top_k_per_key
from contentrec.session import get_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 17
_LONGEST_NGRAM = 4
_MAX_EXHAUSTIVE_LANGUAGES = 6
_NUM_CANDIDATE_CODES = 100
_TRAINING_STEPS = 60
_LEARNING_RATE = 8.0
_MOMENTUM = 0.9
_TEXT_BYTES_PER_BLOCK = 2**18


class LanguageIdModel(NamedTuple):
    """A trained language identifier. ``codewords`` and ``reliability`` have shape ``(languages, bits)``."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for few languages, else the best random candidate."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_NUM_CANDIDATE_CODES)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _extract_ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the full text's hashed n-gram indices and square-rooted relative frequencies (unit L2 norm)."""
    byte_values = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode(), np.uint8
    ).astype(np.uint32)
    ngrams = [byte_values]
    for length in range(1, _LONGEST_NGRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[length:])
    hashes = np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    indices, counts = np.unique(hashes, return_counts=True)
    return indices, np.sqrt(counts / len(hashes), dtype=np.float32)


def _featurize_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated feature indices and values, and the number of features per text."""
    indices, values = zip(*map(_extract_ngram_features, texts))
    return (
        np.concatenate(indices),
        np.concatenate(values),
        np.array([len(row) for row in indices]),
    )


def _fit_bit_classifier(
    texts: list[bytes], lang_ids: np.ndarray, bit_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one bit's classifier. Return its weights and the mean probability of the correct label per language."""
    # Accumulate the gradient in blocks, since its temporary arrays are several times the size of the features.
    slices = slice_by_cost(
        np.array([len(text) for text in texts]), _TEXT_BYTES_PER_BLOCK
    )
    blocks = [
        (block_slice, *_featurize_texts(texts[block_slice])) for block_slice in slices
    ]
    lang_counts = np.bincount(lang_ids, minlength=len(bit_labels))
    labels = bit_labels[lang_ids]
    sample_weights = 1 / (lang_counts[lang_ids] * len(bit_labels))

    def compute_error_probs(weights: np.ndarray) -> np.ndarray:
        margins = [
            np.add.reduceat(
                weights.take(indices) * values, lengths_to_offsets(lengths)[:-1]
            )
            for _, indices, values, lengths in blocks
        ]
        return 0.5 - 0.5 * np.tanh(labels * np.concatenate(margins) / 2)

    weights, velocity = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for _ in range(_TRAINING_STEPS):
        residuals = labels * sample_weights * compute_error_probs(weights)
        gradient = sum(
            np.bincount(
                indices,
                np.repeat(residuals[block_slice], lengths) * values,
                len(weights),
            )
            for block_slice, indices, values, lengths in blocks
        )
        velocity = _MOMENTUM * velocity + _LEARNING_RATE * gradient
        weights += velocity
    return (
        weights,
        np.bincount(lang_ids, 1 - compute_error_probs(weights), len(bit_labels))
        / lang_counts,
    )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script, or null for null input."""
    return text.rlike(r"\p{L}")


def _sample_per_language(
    labelled_df: DataFrame, texts_per_language: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, keeping those with the lowest hashes."""
    # Pre-filter so that only about twice the required number of texts is shuffled.
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in texts_per_language.items()
            for item in (lang, (2 * limit + 50) / count)
        )
    )
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    return top_k_per_key(
        hashed_df.filter(F.col("draw") < fractions[F.col("lang")]).distinct(),
        ["lang"],
        ["draw"],
        limit,
    )


def train_language_identifier(
    documents: DataFrame, sample_size: int = 3000
) -> LanguageIdModel:
    """Train on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    The bit classifiers are fitted in parallel on at most ``sample_size`` distinct, untruncated texts, sampled by
    hash with an equal quota per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = documents.select("lang", "text").filter(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    counts = dict(
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = sorted(counts)
    codebook = codewords(len(languages))
    if not codebook.size:
        return LanguageIdModel(
            languages,
            codebook,
            np.ones(codebook.shape),
            np.zeros((2**_FEATURE_BITS, 0), np.float32),
        )

    def fit_bit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("list_rank", "ascending")])
        bit = examples["bit"][0].as_py()
        lang_ids = np.array(
            [languages.index(lang) for lang in examples["lang"].to_pylist()]
        )
        weights, reliability = _fit_bit_classifier(
            examples["text"].cast(pa.binary()).to_pylist(), lang_ids, codebook[:, bit]
        )
        release_freed_memory()
        return pa.table(
            {"bit": [bit], "weights": [weights], "reliability": [reliability]}
        )

    sample_df = _sample_per_language(
        labelled_df, counts, max(1, sample_size // len(languages))
    )
    per_bit_df = sample_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(codebook.shape[1] - 1)))
    )
    grouped = per_bit_df.repartition(
        get_parallelism(documents.sparkSession), "bit"
    ).groupBy("bit")
    fitted = grouped.applyInArrow(
        fit_bit, "bit bigint, weights array<float>, reliability array<double>"
    ).toArrow()
    reliability, weights = (
        np.stack(fitted.sort_by("bit")[name].to_numpy(), 1)
        for name in ("reliability", "weights")
    )
    return LanguageIdModel(languages, codebook, reliability, weights)


def decode(
    margins: np.ndarray, codebook: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert each row of bit margins to language probabilities using loss-weighted decoding."""
    weights = (
        reliability
        * codebook.shape[1]
        / np.maximum(reliability.sum(axis=1, keepdims=True), 1e-12)
    )
    losses = (
        np.logaddexp(0, -margins) @ (weights * (codebook > 0)).T
        + np.logaddexp(0, margins) @ (weights * (codebook < 0)).T
    )
    # Scale by half the code length: two codewords differ in about that many bits, which are highly correlated.
    odds = np.exp(
        (losses.min(axis=1, keepdims=True) - losses) / max(codebook.shape[1] / 2, 1)
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _predict_languages(
    documents: DataFrame, model: LanguageIdModel, min_lead: float
) -> DataFrame:
    prefer_small_arrow_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("language string, score double, lead double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, codebook, reliability, weights = broadcast_model.value
        # Column 0 represents UNDETERMINED, so argmax selects it for rows that are not decoded.
        probs = np.zeros((len(texts), len(languages) + 2))
        if languages and texts.null_count < len(texts):
            features = (
                _extract_ngram_features(text.as_py()) for text in texts.drop_null()
            )
            margins = np.array(
                [values @ weights.take(indices, axis=0) for indices, values in features]
            )
            probs[texts.is_valid().to_numpy(zero_copy_only=False), 1:-1] = decode(
                margins, codebook, reliability
            )
        second_best, best = np.sort(probs)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *languages]).take(probs.argmax(axis=1))
        return pa.record_batch(
            {"language": predictions, "score": best, "lead": best - second_best}
        ).to_struct_array()

    text = F.col("row.text")
    scored_df = packed(documents).withColumn(
        "verdict", predict(F.when(has_letter(text), text.cast("binary")))
    )
    return scored_df.withColumn(
        "is_ambiguous",
        (F.col("verdict.lead") < min_lead) | (F.col("verdict.score") == 0),
    )


def identify_languages(
    documents: DataFrame, model: LanguageIdModel, min_lead: float = 0.1
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``lang_score``, and ``lang_ambiguous``.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_lead``. Ties go to the
    language that sorts first. Each row is classified independently, using only its full text. Texts that are null
    or have no letters get ``und`` with score 0 and are ambiguous, as are all texts if the model has no languages.
    Input columns are preserved unless they share a name with an output column. Empty input gives empty output.
    """
    return unpacked(
        _predict_languages(documents, model, min_lead),
        lang_pred=F.col("verdict.language"),
        lang_score=F.col("verdict.score"),
        lang_ambiguous=F.col("is_ambiguous"),
    )


def drop_ambiguous_language_rows(
    documents: DataFrame, model: LanguageIdModel, min_lead: float = 0.1
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` flags as ambiguous and return the rest unchanged."""
    return unpacked(
        _predict_languages(documents, model, min_lead).filter(~F.col("is_ambiguous"))
    )
