"""Score toxicity as weighted lexicon matches per word, using Aho-Corasick matching on normalised text."""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import iter_texts
from tillroll.llm.columns import unique_column_name, text_or_empty
from tillroll.llm.folding import normalise_words, expand_variants
from tillroll.runtime import materialize

# Default weights for common English insults, used before labels are available. A trailing * marks a stem.
SEED_WEIGHTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "clown": 0.4,
    "disgusting": 0.5,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "loser*": 0.7,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum": 0.9,
    "shut up": 0.5,
    "stupid*": 0.8,
    "trash": 0.5,
    "worthless": 0.6,
}
# Allowlist of harmless phrases that contain lexicon words.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

# Smoothing term added to every word count, so that one weak match does not flag a short text.
PRIOR_WORDS = 50
MAX_EXAMPLES = 20_000
MAX_ENTRIES = 50_000
STEM_LENGTHS = range(3, 13)
# An entry is learned only if at least this number and fraction of the examples containing it are toxic.
MIN_TOXIC_EXAMPLES = 3
MIN_TOXIC_SHARE = 0.6
# Pseudo-count that smooths that fraction towards the base rate.
PRIOR_EXAMPLES = 2


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, stems and phrases, with an allowlist and the match density threshold that scores 0.5."""

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = 0.005

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
    ) -> "Lexicon":
        """Return a copy updated with entries, weights and a threshold learned from at most ``max_examples`` labels.

        Null labels are ignored, a key with conflicting labels is toxic, and texts are approximately deduplicated.
        The lexicon is returned unchanged unless both classes are present.
        """
        examples = _sample_examples(documents, labels, key, text, label, max_examples)
        if examples.select("toxic").distinct().count() < 2:
            return self
        fitted = replace(self, weights={**self.weights, **_learn_weights(examples)})
        densities = examples.select(
            "toxic", fitted._density(documents.sparkSession, "text").alias("density")
        )
        toxic_median, clean_p99 = densities.agg(
            F.median(F.when(F.col("toxic"), F.col("density"))),
            F.percentile(F.when(~F.col("toxic"), F.col("density")), 0.99),
        ).first()
        # Scale down the median because unseen toxic texts match fewer entries than the training examples.
        return replace(
            fitted, threshold=max(toxic_median / 3, clean_p99) or self.threshold
        )

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a document-level ``score`` from 0 to 1 and a ``predicted`` label, which is 1 for scores of 0.5 or more.

        Only the highest-weighted match starting at each word counts, and matches inside allowlisted phrases are ignored.
        Null and empty texts score 0.
        """
        scored = documents.withColumn(
            "score", self._score(documents.sparkSession, text)
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_clean(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Return the documents that score below 0.5."""
        score_col = unique_column_name(documents, "toxicity")
        return (
            documents.withColumn(score_col, self._score(documents.sparkSession, text))
            .filter(F.col(score_col) < 0.5)
            .drop(score_col)
        )

    def _score(self, spark: SparkSession, text: str) -> Column:
        return 1 - self.threshold / (self._density(spark, text) + self.threshold)

    def _density(self, spark: SparkSession, text: str) -> Column:
        patterns = {
            _entry_to_pattern(entry): weight for entry, weight in self.weights.items()
        }
        broadcast_patterns = spark.sparkContext.broadcast(
            patterns | {_entry_to_pattern(phrase): None for phrase in self.exceptions}
        )

        @F.arrow_udf("double")
        def compute_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for pattern, weight in broadcast_patterns.value.items():
                if pattern.strip():
                    automaton.add_word(pattern, (len(pattern), weight))
            automaton.make_automaton()
            for texts in batches:
                yield pa.array(
                    (_density(automaton, text) for text in iter_texts(texts)),
                    pa.float64(),
                )

        return compute_density(text_or_empty(text))


def _entry_to_pattern(entry: str) -> str:
    """Convert a lexicon entry to a pattern that matches normalised, space-delimited words."""
    return (
        " "
        + expand_variants(" ".join(normalise_words(entry)))[0]
        + ("" if entry.endswith("*") else " ")
    )


def _density(automaton: ahocorasick.Automaton, text: str) -> float:
    words = normalise_words(text)
    max_weights, allowed_offsets = Counter(), set()
    for variant in expand_variants(f" {' '.join(words)} ") if len(automaton) else ():
        for end, (length, weight) in automaton.iter(variant):
            start = end + 1 - length
            if weight is None:
                allowed_offsets.update(range(start, end))
            else:
                max_weights[start] = max(max_weights[start], weight)
    return sum(
        weight for start, weight in max_weights.items() if start not in allowed_offsets
    ) / (len(words) + PRIOR_WORDS)


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_examples: int,
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a sample of the labels, deduplicated per class by minimum shingle hash."""

    @F.arrow_udf("long")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        def minhash(words: list[bytes]) -> int:
            shingles = zip(
                *(words[start:] for start in range(min(5, len(words)))), strict=False
            )
            return min(map(zlib.crc32, map(b" ".join, shingles)), default=0)

        return pa.array(
            (minhash(text.lower().split()) for text in iter_texts(texts)), pa.int64()
        )

    labels_by_key = labels.filter(F.col(label).isNotNull()).groupBy(
        F.col(key).alias("key")
    )
    resolved_labels = labels_by_key.agg(
        F.max(F.col(label).cast("boolean")).alias("toxic")
    )
    sample = resolved_labels.orderBy(F.xxhash64("key"), "key").limit(max_examples)
    texts = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    examples = texts.join(F.broadcast(sample), "key").withColumn(
        "shingle", compute_minhashes(F.col("text").cast("binary"))
    )
    return materialize(
        examples.groupBy("toxic", "shingle")
        .agg(F.min("text").alias("text"))
        .drop("shingle")
    )


def _learn_weights(examples: DataFrame) -> dict[str, float]:
    """Return words and stems that predict toxicity, weighted by their normalised gain over the base toxic rate."""
    counts = _entry_counts(examples)
    base_rate = counts.agg(F.try_divide(F.sum("toxic"), F.sum("all"))).first()[0]
    if base_rate in (None, 1):
        return {}
    toxic_rate = (F.col("toxic") + base_rate * PRIOR_EXAMPLES) / (
        F.col("all") + PRIOR_EXAMPLES
    )
    candidates = counts.filter(
        (F.col("toxic") >= MIN_TOXIC_EXAMPLES)
        & (toxic_rate >= max(MIN_TOXIC_SHARE, (1 + base_rate) / 2))
    )
    weighted = candidates.select(
        "entry", "toxic", ((toxic_rate - base_rate) / (1 - base_rate)).alias("weight")
    )
    entries = weighted.orderBy(F.desc("toxic"), "entry").take(MAX_ENTRIES)

    # Drop stems whose support comes almost entirely from one longer entry; they would only add false positives.
    longer_entry_support = Counter()
    for entry, support, _ in entries:
        for stem in _stems(entry.removesuffix("*")) - {entry}:
            longer_entry_support[stem] = max(longer_entry_support[stem], support)
    return {
        entry: weight
        for entry, support, weight in entries
        if longer_entry_support[entry] < 0.9 * support
    }


def _stems(word: str) -> set[str]:
    return {f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)}


def _entry_counts(examples: DataFrame) -> DataFrame:
    """Count the examples containing each word and stem, among ``toxic`` examples and among ``all`` examples."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts, stem_counts = (
                {True: Counter(), False: Counter()} for _ in range(2)
            )
            for is_toxic, text in zip(
                batch["toxic"].to_pylist(), iter_texts(batch["text"]), strict=True
            ):
                words = set(normalise_words(text))
                word_counts[is_toxic].update(words)
                stem_counts[is_toxic].update(
                    {
                        word[:end]
                        for word in words
                        for end in STEM_LENGTHS
                        if end <= len(word)
                    }
                )
            for suffix, counters in (("", word_counts), ("*", stem_counts)):
                for is_toxic, counter in counters.items():
                    entries = pa.array(
                        (entry + suffix for entry in counter), pa.string()
                    )
                    columns = [
                        entries,
                        pa.repeat(is_toxic, len(counter)),
                        pa.array(counter.values(), pa.int64()),
                    ]
                    yield pa.record_batch(columns, ["entry", "is_toxic", "count"])

    partial_counts = examples.mapInArrow(
        count_entries, "entry string, is_toxic boolean, count long"
    )
    toxic_count = F.sum(F.col("count") * F.col("is_toxic").cast("int")).alias("toxic")
    return materialize(
        partial_counts.groupBy("entry").agg(toxic_count, F.sum("count").alias("all"))
    )
