"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import iter_texts, lengths_to_offsets, concat_ranges
from tillroll.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from tillroll.runtime import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
SMOOTHING = 0.1
MIN_SCORE = 0.5
# Size limit for the broadcast matrix: fits 256 languages at the default bucket count.
MOST_MODEL_BYTES = 128 * 2**20

_BLOCK_CHARACTERS = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier holding alphabetically sorted languages, each with a log prior and bucket log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text: str = "text",
        label: str = "lang",
        bucket_bits: int = BUCKET_BITS,
    ) -> "LanguageModel":
        """Train on the full text of every labelled example that contains a letter.

        Only aggregated counts are collected to the driver.
        """
        labelled = examples.filter(F.col(label).isNotNull() & _has_letter(text))
        counts = _bucket_counts(
            labelled.select(F.col(label).cast("string"), text_or_empty(text)),
            bucket_bits,
        )
        max_languages = MOST_MODEL_BYTES // (4 << bucket_bits)
        prior_counts = sorted(
            counts.filter("bucket IS NULL")
            .select("language", "count")
            .take(max_languages + 1)
        )
        if len(prior_counts) > max_languages:
            raise ValueError(
                f"More than {max_languages} languages need fewer than {bucket_bits} bucket bits."
            )
        languages = tuple(language for language, _ in prior_counts)
        doc_counts = np.array([count for _, count in prior_counts], np.float64)

        ngram_counts = counts.filter("bucket IS NOT NULL").toArrow()
        row_indices = pc.index_in(
            ngram_counts["language"], pa.array(languages, pa.string())
        ).to_numpy()
        matrix = np.full((len(languages), 1 << bucket_bits), SMOOTHING)
        matrix[row_indices, ngram_counts["bucket"].to_numpy()] += ngram_counts[
            "count"
        ].to_numpy()
        log_probabilities = np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(languages, np.log(doc_counts / doc_counts.sum()), log_probabilities)

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, based only on each document's full text.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties are broken alphabetically.
        """
        return with_struct_fields(
            documents, self._prediction(documents.sparkSession, text)
        )

    def keep_identified(
        self,
        documents: DataFrame,
        text: str = "text",
        wanted: Iterable[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Keep documents classified as a ``wanted`` language (default: any) with a score of at least ``min_score``.

        Texts that are null or contain no letters are dropped. A model with no languages keeps all other texts.
        """
        if not self.languages:
            return documents.filter(_has_letter(text))
        prediction_col = unique_column_name(documents, "language")
        is_wanted = F.col(prediction_col).lang_pred.isin(
            list(self.languages if wanted is None else wanted)
        )
        predictions = documents.withColumn(
            prediction_col, self._prediction(documents.sparkSession, text)
        )
        return predictions.filter(
            is_wanted & (F.col(prediction_col).score >= min_score)
        ).drop(prediction_col)

    def _prediction(self, spark: SparkSession, text: str) -> Column:
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        broadcast_matrix = spark.sparkContext.broadcast(self.log_probabilities)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            # Each character is counted once per n-gram length, so rescale to avoid an overconfident posterior.
            logits = (
                log_priors
                + _log_likelihoods(texts, broadcast_matrix.value) / LONGEST_NGRAM
            )
            posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            predicted = pa.array(labels).take(
                np.where(is_valid, logits.argmax(axis=1), len(labels) - 1)
            )
            return pa.StructArray.from_arrays(
                [predicted, pa.array(posterior * is_valid)], ["lang_pred", "score"]
            )

        return predict_language(F.when(_has_letter(text), text_or_empty(text)))


def _has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def _bucket_counts(examples: DataFrame, bucket_bits: int) -> DataFrame:
    """Count n-grams per ``language`` and ``bucket``. The null bucket holds each language's document count."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_buckets = 1 << bucket_bits
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in batches:
            labels, texts = batch.columns
            for language in labels.unique().to_pylist():
                language_texts = texts.filter(pc.equal(labels, language))
                totals[language][num_buckets] += len(language_texts)
                for _, _, ngrams in _iter_csr_blocks(language_texts, bucket_bits):
                    totals[language] += np.bincount(ngrams, minlength=num_buckets + 1)
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            columns = (
                pa.repeat(language, len(seen)),
                pa.array(seen, pa.int32(), seen == num_buckets),
                counts[seen],
            )
            yield pa.record_batch(list(columns), ["language", "bucket", "count"])

    subtotals = examples.toDF("language", "text").mapInArrow(
        count_ngrams, "language string, bucket int, count long"
    )
    return materialize(
        subtotals.groupBy("language", "bucket").agg(F.sum("count").alias("count"))
    )


def _log_likelihoods(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply sparse n-gram counts by the transposed model matrix, giving a (texts, languages) array."""
    sums = np.zeros((len(texts), len(matrix)))
    for text_indices, offsets, ngrams in _iter_csr_blocks(
        texts, matrix.shape[1].bit_length() - 1
    ):
        products = [
            np.add.reduceat(weights.take(ngrams), offsets, dtype=np.float64)
            for weights in matrix
        ]
        np.add.at(sums, text_indices, np.column_stack(products))
    return sums


def _iter_csr_blocks(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield bounded-size compressed sparse row (CSR) blocks as (text indices, row offsets, buckets).

    A long text is split across several rows, which overlap so that every n-gram is counted exactly once.
    """
    overlap = LONGEST_NGRAM - 1
    text_indices, chunks, block_size = [], [], 0
    for text_index, text in enumerate(iter_texts(texts)):
        padded = f" {text.lower()}{' ' * overlap}" if text else ""
        for start in range(0, len(padded) - overlap, _BLOCK_CHARACTERS):
            text_indices.append(text_index)
            chunks.append(padded[start : start + _BLOCK_CHARACTERS + overlap])
            block_size += len(chunks[-1])
            if block_size >= _BLOCK_CHARACTERS:
                yield text_indices, *_hashed_ngrams(chunks, bucket_bits)
                text_indices, chunks, block_size = [], [], 0
    if chunks:
        yield text_indices, *_hashed_ngrams(chunks, bucket_bits)


def _hashed_ngrams(
    chunks: list[str], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    lengths = np.array([len(chunk) for chunk in chunks])
    num_positions = len(code_points) - LONGEST_NGRAM + 1
    hashes = np.ones(num_positions, np.uint32)
    buckets = np.empty((num_positions, LONGEST_NGRAM), np.intp)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + num_positions]
        ) * _HASH_MULTIPLIER
        buckets[:, offset] = hashes >> (32 - bucket_bits)
    positions_per_chunk = lengths - LONGEST_NGRAM + 1
    valid_buckets = buckets.take(
        concat_ranges(lengths_to_offsets(lengths)[:-1], positions_per_chunk), axis=0
    )
    return (
        lengths_to_offsets(positions_per_chunk)[:-1] * LONGEST_NGRAM,
        valid_buckets.ravel(),
    )
