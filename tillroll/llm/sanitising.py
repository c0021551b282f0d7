"""Redact PII and the terms that could re-identify it (C-sanitisation; Sánchez and Batet, 2016).

The protected entities are the identifiers in a corpus. An entity e has information content IC(e) = -log p(e),
of which a term t reveals PMI(e; t) = log(p(e | t) / p(e)). All probabilities come from document frequencies.
A term's disclosure score is PMI / IC, which is 1 for a term that never appears without the entity.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.llm.batches import iter_texts
from tillroll.llm.bloom import BlockedBloomFilter
from tillroll.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from tillroll.llm.hot_keys import skew_join
from tillroll.llm.identifiers import find_identifiers
from tillroll.runtime import materialize

STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"
# Term tables larger than this are joined to the documents instead of being broadcast.
MAX_BROADCAST_BYTES = 16 * 2**20

_TERM_PATTERN = re.compile(r"\w+")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SANITISED_SCHEMA = "spans array<struct<kind: string, start: long, end: long, replacement: string>>, rewritten string"
# Number of most common terms whose frequencies are broadcast for early pruning; the rest are joined.
_MAX_COMMON_TERMS = 100_000
_ENTRY_BYTES = 32


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str


@dataclass(frozen=True)
class DisclosureThresholds:
    """Disclosure scores above which a term is redacted.

    In a document with an identifier, a term can reveal the redacted value, so one co-occurrence is enough.
    In other documents, a term is redacted only if it co-occurs with its entity in ``min_support`` distinct texts.
    """

    beside_identifier: float = 0.95
    anywhere: float = 0.98
    min_support: int = 2


DEFAULT_THRESHOLDS = DisclosureThresholds()


def find_sensitive_terms(
    documents: DataFrame,
    text: str = "text",
    thresholds: DisclosureThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each sensitive lowercase ``term`` with its ``disclosure``, ``replacement`` and ``anywhere`` flag.

    A term is generalised to its stem, such as ``smi*``, or removed if it has no stem or the stem is also
    sensitive. An entity that appears in every document carries no information, so no term discloses it.
    """
    disclosure = F.col("disclosure")
    redact_anywhere = (disclosure > thresholds.anywhere) & (
        F.col("support") >= thresholds.min_support
    )
    min_disclosure = min(thresholds.beside_identifier, thresholds.anywhere)
    sensitive_terms = materialize(
        _compute_disclosure_scores(
            documents.select(text_or_empty(text).alias("text")), min_disclosure
        )
        .filter(redact_anywhere | (disclosure > thresholds.beside_identifier))
        .groupBy("term")
        .agg(
            F.max(disclosure).alias("disclosure"),
            F.bool_or(redact_anywhere).alias("anywhere"),
        )
    )
    is_stem = F.col("term").endswith("*")
    stems = sensitive_terms.filter(is_stem).select(
        F.col("term").alias("stem"), F.lit(True).alias("is_revealing")
    )
    words = sensitive_terms.filter(~is_stem).withColumn(
        "stem", F.concat(F.left("term", F.lit(STEM_LENGTH)), F.lit("*"))
    )
    should_remove = F.col("is_revealing") | (F.length("term") <= STEM_LENGTH)
    replacement = (
        F.when(should_remove, REDACTION_PLACEHOLDER)
        .otherwise(F.col("stem"))
        .alias("replacement")
    )
    return materialize(
        skew_join(words, stems, "stem").select(
            "term", "disclosure", replacement, "anywhere"
        )
    )


def sanitise(
    documents: DataFrame,
    terms: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each text's redaction ``spans`` (kind, start, end, replacement) and the ``sanitised`` text.

    Spans are sorted by start offset and cover identifiers plus any terms from ``find_sensitive_terms`` outside
    them (kind ``term``). An identifier is generalised to its kind, such as ``[EMAIL]``, and overlapping spans
    are redacted together. A null text has no spans and stays null.
    """
    redacted, result_col = _with_redactions(
        documents, terms, key, text, most_broadcast_bytes
    )
    fields = F.col(result_col).spans.alias("spans"), F.coalesce(
        F.col(result_col).rewritten, text
    ).alias("sanitised")
    return with_struct_fields(redacted, F.struct(*fields)).drop(result_col)


def sanitise_text_column(
    documents: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace the text column with its sanitised version, preserving all rows and columns."""
    redacted, result_col = _with_redactions(
        documents, terms, key, text, MAX_BROADCAST_BYTES
    )
    return redacted.withColumn(
        text, F.coalesce(F.col(result_col).rewritten, text)
    ).drop(result_col)


def _with_redactions(
    documents: DataFrame,
    terms: DataFrame,
    key: str,
    text: str,
    most_broadcast_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column with the spans and any redacted text. Return the DataFrame and the column name."""
    result_col = unique_column_name(documents, "findings")
    terms = terms.select("term", "replacement", "anywhere")
    estimated_bytes = (
        terms.agg(F.sum(F.octet_length("term") + _ENTRY_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= most_broadcast_bytes:
        entries = terms.toArrow().to_pylist()
        joined_terms = F.lit(None).cast(ArrayType(terms.schema))
    else:
        entries = []
        joined_terms = F.col(result_col)
        documents = _with_matching_terms(documents, terms, key, text, result_col)
    broadcast_maps = documents.sparkSession.sparkContext.broadcast(
        _build_replacement_maps(entries)
    )

    @F.arrow_udf(_SANITISED_SCHEMA)
    def redact_texts(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        spans, rewritten = [], []
        for original, doc_terms in zip(
            iter_texts(texts), term_lists.to_pylist(), strict=True
        ):
            spans.append(
                _find_spans(
                    original,
                    *(
                        _build_replacement_maps(doc_terms)
                        if doc_terms
                        else broadcast_maps.value
                    ),
                )
            )
            rewritten.append(_redact_spans(original, spans[-1]) if spans[-1] else None)
        columns = [
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(rewritten, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "rewritten"])

    return (
        documents.withColumn(
            result_col, redact_texts(text_or_empty(text), joined_terms)
        ),
        result_col,
    )


def _with_matching_terms(
    documents: DataFrame, terms: DataFrame, key: str, text: str, name: str
) -> DataFrame:
    """Add an array column ``name`` with the rows of ``terms`` that occur in each document."""

    @F.arrow_udf("array<string>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(_extract_terms, iter_texts(texts)), pa.list_(pa.string()))

    join_key = unique_column_name(documents, "row")
    row_hash = F.xxhash64(key, text)
    exploded_terms = F.explode_outer(extract_distinct_terms(text_or_empty(text))).alias(
        "term"
    )
    candidates, _ = BlockedBloomFilter.of(terms, "term").split(
        documents.select(row_hash.alias(join_key), exploded_terms), "term"
    )
    matches = skew_join(materialize(candidates.dropna()), terms, "term").dropna()
    terms_by_doc = matches.groupBy(join_key).agg(
        F.collect_set(F.struct(*terms.columns)).alias(name)
    )
    return skew_join(
        documents.withColumn(join_key, row_hash), materialize(terms_by_doc), join_key
    ).drop(join_key)


def _build_replacement_maps(
    entries: list[dict],
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the term-to-replacement maps for documents with and without an identifier."""
    beside_identifier = {entry["term"]: entry["replacement"] for entry in entries}
    return beside_identifier, {
        entry["term"]: entry["replacement"] for entry in entries if entry["anywhere"]
    }


def _compute_disclosure_scores(texts: DataFrame, min_disclosure: float) -> DataFrame:
    """Return ``term``, ``disclosure`` and ``support`` (distinct texts) for each co-occurring term-entity pair.

    A pair is pruned if the term is too common to exceed ``min_disclosure`` even if all the entity's documents have it.
    """
    entity_texts = _texts_with_entities(texts)
    information_content = F.log(texts.count() / F.col("with_entity"))
    # Upper bound on a sensitive term's document frequency, with a tolerance for rounding error.
    max_doc_freq = (
        F.col("with_entity")
        * F.exp((1 - min_disclosure) * information_content)
        * (1 + 1e-9)
    )
    mentions = materialize(
        _extract_entity_mentions(entity_texts)
        .filter(information_content > 0)
        .withColumn("most", max_doc_freq)
    )
    texts_with_limits = entity_texts.join(
        mentions.groupBy("wording").agg(F.max("most").alias("most")), "wording"
    )
    pairs = (
        _find_rare_terms(texts_with_limits, texts)
        .join(mentions, "wording")
        .filter("with_term <= most")
    )
    cooccurrences = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("both"), F.count("*").alias("support")
    )
    pmi = F.log(F.col("both") / F.col("with_term")) + information_content
    return cooccurrences.select(
        "term", F.try_divide(pmi, information_content).alias("disclosure"), "support"
    )


def _extract_terms(text: str) -> set[str]:
    return set(map(str.lower, _TERM_PATTERN.findall(text)))


def _with_stems(terms: set[str]) -> set[str]:
    stems = {term[:STEM_LENGTH] for term in terms if len(term) > STEM_LENGTH}
    return terms.union(f"{stem}*" for stem in stems)


def _texts_with_entities(texts: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with an identifier, plus its hash (``wording``), ``entities`` and count (``copies``)."""

    def extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entities = [
                {f"{match.kind}:{match.value}" for match in find_identifiers(text)}
                for text in iter_texts(batch["text"])
            ]
            with_entities = batch.append_column(
                "entities", pa.array(entities, pa.list_(pa.string()))
            )
            yield with_entities.filter(pa.array(map(bool, entities), pa.bool_()))

    entity_texts = texts.filter(F.col("text").rlike("[0-9@]")).mapInArrow(
        extract_entities, "text string, entities array<string>"
    )
    first_values = (F.first(name).alias(name) for name in entity_texts.columns)
    return materialize(
        entity_texts.groupBy(F.xxhash64("text").alias("wording")).agg(
            *first_values, F.count("*").alias("copies")
        )
    )


def _extract_entity_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return a row per mention: ``wording``, ``copies``, the ``entity`` hash and its document frequency ``with_entity``.

    Entities that occur in exactly the same texts have identical disclosure scores, so only one is kept. This
    avoids a cross product of addresses and words when a text contains a long address list.
    """
    exploded = entity_texts.select(
        "wording", "copies", F.explode("entities").alias("entity")
    )
    mentions = materialize(exploded.withColumn("entity", F.xxhash64("entity")))
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.struct(F.bit_xor("wording"), F.bit_xor(F.xxhash64("wording"))).alias("texts"),
    )
    representatives = (
        entities.groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return skew_join(mentions, materialize(representatives), "entity").dropna()


def _find_rare_terms(texts_with_limits: DataFrame, texts: DataFrame) -> DataFrame:
    """For each ``wording``, return every ``term`` whose document frequency ``with_term`` is within the limit ``most``."""
    doc_freqs = materialize(_document_frequencies(texts).filter("with_term > 1"))
    top_terms = (
        doc_freqs.orderBy(F.desc("with_term"))
        .limit(_MAX_COMMON_TERMS)
        .toArrow()
        .to_pydict()
    )
    broadcast_freqs = texts.sparkSession.sparkContext.broadcast(
        dict(zip(*top_terms.values(), strict=True))
    )

    @F.arrow_udf("array<string>")
    def find_candidate_terms(text_batch: pa.Array, limits: pa.Array) -> pa.Array:
        freqs = broadcast_freqs.value
        rows = zip(iter_texts(text_batch), limits.to_pylist(), strict=True)
        candidates = (
            [
                term
                for term in _with_stems(_extract_terms(text))
                if freqs.get(term, 1) <= limit
            ]
            for text, limit in rows
        )
        return pa.array(candidates, pa.list_(pa.string()))

    term_lists = materialize(
        texts_with_limits.select(
            "wording", "most", find_candidate_terms("text", "most").alias("terms")
        )
    )
    with_freqs = skew_join(
        term_lists.select("wording", "most", F.explode("terms").alias("term")),
        doc_freqs,
        "term",
    )
    return with_freqs.fillna({"with_term": 1}).filter("with_term <= most").drop("most")


def _document_frequencies(texts: DataFrame) -> DataFrame:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in iter_texts(batch["text"]):
                counts.update(_with_stems(_extract_terms(text)))
            columns = [
                pa.array(counts.keys(), pa.string()),
                pa.array(counts.values(), pa.int64()),
            ]
            yield pa.record_batch(columns, ["term", "count"])

    return (
        texts.mapInArrow(count_terms, "term string, count long")
        .groupBy("term")
        .agg(F.sum("count").alias("with_term"))
    )


def _find_spans(
    text: str, beside_identifier: Mapping[str, str], anywhere: Mapping[str, str]
) -> list[Span]:
    spans = [
        Span(kind, start, end, f"[{kind.upper()}]")
        for kind, start, end, _ in find_identifiers(text)
    ]
    replacements = beside_identifier if spans else anywhere
    if replacements and not replacements.keys().isdisjoint(
        map(str.lower, _TERM_PATTERN.findall(text))
    ):
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        spans += [
            Span("term", *word.span(), replacement)
            for word in _TERM_PATTERN.finditer(text)
            if (replacement := replacements.get(word[0].lower()))
            and not all(covered[word.start() : word.end()])
        ]
    return sorted(spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        elif span.kind != "term" and parts[-1].endswith("*"):
            # The stem of a term that overlaps an identifier could leak part of the identifier.
            parts[-1] = span.replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
