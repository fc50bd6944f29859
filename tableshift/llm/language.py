"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tableshift.llm.batches import (
    SLICE_SIZE,
    map_text_slices,
    sizes_to_parent_indices,
    split_by_size,
)

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
# Reserve the first quarter of the buckets for unigrams so the alphabet can be derived from them.
_LETTER_BUCKETS = 2**16
_SMOOTHING = 0.1
_CHARACTERS_AT_ONCE = 2**16
# Above this many languages, a row lookup per occurrence costs more than sorting to merge duplicates.
_FEW_LANGUAGES = 12
_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages, log priors, a bucket-by-language matrix and the training alphabet.

    The matrix takes 1 MiB per language, regardless of corpus size.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    alphabet: np.ndarray

    def predict(self, text: str) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and a ``score`` from 0 to 1.

        The score is that language's probability multiplied by the fraction of the text's letters
        seen in training, so an unseen script scores low whichever language it most resembles.

        Texts are never truncated, and ties go to the language that sorts first. Null texts and
        texts without letters get ``und`` with score 0. A model trained on no languages labels all
        other texts ``und`` with score 1, since it has no evidence to reject them.
        """
        return map_text_slices(self._predict, text, "lang_pred string, score double")

    def _predict(self, texts: pa.Array) -> pa.Array:
        symbols, doc_indices, has_letter = _extract_symbols(texts)
        # Each character appears in n-grams of every length, so scale down to avoid overcounting it.
        logits = (
            self.log_priors + self._evidence(symbols, doc_indices) / _MAX_NGRAM_LENGTH
        )
        score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        starts = _run_starts(doc_indices)
        unseen_counts = np.add.reduceat(
            ~self.alphabet.take(_letter_buckets(symbols)), starts
        )
        score *= 1 - unseen_counts / np.add.reduceat(symbols != _SPACE, starts).clip(1)
        best_indices = np.where(has_letter, logits.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, score * has_letter], ["lang_pred", "score"]
        )

    def _evidence(self, symbols: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Sum the n-gram log probabilities for each text and language."""
        matrix = self.log_probabilities.value
        log_likelihoods = np.zeros((doc_indices[-1] + 1, len(self.languages)))
        merge = len(self.languages) > _FEW_LANGUAGES
        for doc, bucket, count in _count_ngrams(symbols, doc_indices, merge=merge):
            terms = matrix.take(bucket, axis=0)
            starts = _run_starts(doc)
            if merge:
                terms = terms * count[:, None]
            log_likelihoods[doc[starts]] += np.add.reduceat(
                terms, starts, dtype=np.float64
            )
        return log_likelihoods


def train_language_model(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageModel:
    """Train on about ``docs_per_language`` rows per language, or all rows if there are fewer.

    Rows are sampled by the hash of ``key``. Rows whose language is null or ``und`` are ignored, null
    text is treated as empty, and duplicates are not removed. Priors are computed before sampling.
    """
    labelled_df = docs.select(
        col(key).alias("id"),
        col(text).alias("text"),
        col(lang).cast("string").alias("lang"),
    ).filter(col("lang") != UNDETERMINED)
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} languages")
    doc_counts = doc_counts or {UNDETERMINED: 1}
    lang_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    doc_count = get(lit(list(doc_counts.values())), lang_index)
    sample_df = labelled_df.filter(
        pmod(xxhash64("id"), doc_count) < docs_per_language
    ).select(
        lang_index.alias("language"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    num_cells = len(doc_counts) << _BUCKET_BITS

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            for span in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
            ):
                lang_indices = batch["language"][span].to_numpy()
                for doc, bucket, count in _count_ngrams(
                    *_extract_symbols(batch["text"][span])[:2]
                ):
                    np.add.at(
                        counts, bucket * len(doc_counts) + lang_indices[doc], count
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = sample_df.mapInArrow(
        count_partition_ngrams, "cell bigint, count bigint"
    )
    totals = partial_counts_df.groupBy("cell").sum("count").toArrow()
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_cells).reshape(
        -1, len(doc_counts)
    )
    matrix = docs.sparkSession.sparkContext.broadcast(_log_probabilities(counts))
    log_priors = np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values()))
    alphabet = counts[:_LETTER_BUCKETS].any(axis=1) | ~counts.any()
    return LanguageModel(list(doc_counts), log_priors, matrix, alphabet)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``lang_pred`` and ``score`` for each row, predicted from its text alone.

    Duplicate rows and null keys are preserved. Empty input produces empty output.
    """
    predictions_df = docs.select(
        col(key).alias("id"), model.predict(text).alias("found")
    )
    return predictions_df.select(col("id").alias(key), "found.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose text has a letter and scores at least ``min_score``, preserving all columns."""
    return docs.filter(
        model.predict(text)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log probabilities per language. Unseen buckets favour no language."""
    seen = counts.any(axis=1)
    smoothed = counts[seen] + _SMOOTHING
    matrix = np.zeros(counts.shape, np.float32)
    matrix[seen] = np.log(smoothed / smoothed.sum(axis=0))
    return matrix


def _extract_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the lowercased letters and marks of all texts, with one space around each run.

    Also returns the text index of each symbol, and whether each text contains a letter.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, padded), np.int64)
    lowercase = np.full(codepoints.max() + 1, _SPACE, "<u4")
    is_letter = np.zeros(codepoints.max() + 1, bool)
    for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            lowercase[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    symbols = lowercase.take(codepoints)
    starts = lengths.cumsum() - lengths
    keep_mask = symbols != _SPACE
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[starts] = True
    has_letter = np.logical_or.reduceat(is_letter.take(codepoints), starts)
    return symbols[keep_mask], sizes_to_parent_indices(lengths)[keep_mask], has_letter


def _count_ngrams(
    symbols: np.ndarray, doc_indices: np.ndarray, *, merge: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
    """Yield a sparse text-by-bucket matrix as (text, bucket, count) chunks, each sorted by text.

    Entries for the same cell are additive. Each occurrence is a separate entry with count 1, unless
    ``merge`` is set, which combines duplicates within a window at the cost of a sort.
    """
    for start in range(0, len(symbols), _CHARACTERS_AT_ONCE):
        window = slice(start, start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1)
        ngrams = _hash_ngrams(symbols[window], doc_indices[window])
        if merge:
            cells = [doc << _BUCKET_BITS | bucket for doc, bucket in ngrams]
            unique = np.unique_counts(np.concatenate(cells))
            yield unique.values >> _BUCKET_BITS, unique.values & 2**_BUCKET_BITS - 1, unique.counts
        else:
            yield from ((doc, bucket, 1) for doc, bucket in ngrams)


def _hash_ngrams(
    symbols: np.ndarray, doc_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the text index and bucket of n-grams starting in the window."""
    hashes = np.zeros(_CHARACTERS_AT_ONCE, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ends = slice(offset, offset + _CHARACTERS_AT_ONCE)
        hashes = (hashes[: len(symbols[ends])] ^ symbols[ends]) * np.uint32(
            _HASH_MULTIPLIER
        )
        if offset:
            bucket = _LETTER_BUCKETS + (hashes // 4 * 3 >> 32 - _BUCKET_BITS)
        else:
            bucket = _letter_buckets(symbols[ends])
        same_doc = doc_indices[ends] == doc_indices[: len(bucket)]
        yield doc_indices[ends][same_doc], bucket[same_doc]


def _letter_buckets(symbols: np.ndarray) -> np.ndarray:
    return symbols & _LETTER_BUCKETS - 1


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)
