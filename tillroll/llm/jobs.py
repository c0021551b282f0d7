"""Jobs that run each corpus operator with its default parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import BytePairCodec
from tillroll.llm.columns import is_held_out
from tillroll.llm.embedding_dedup import find_embedding_duplicates
from tillroll.llm.identifiers import KINDS
from tillroll.llm.language import LanguageModel
from tillroll.llm.packing import pack_texts
from tillroll.llm.sanitising import find_sensitive_terms, sanitise
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.token_files import ids_checksum, read_token_files, write_token_files
from tillroll.llm.tokens import TextEncoder, tokenizer_path
from tillroll.llm.toxicity import Lexicon
from tillroll.runtime import resolve_output_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the training data tokenizer, which appends ``END_ID`` to each document."""
    return TextEncoder(spark, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language classifier on ``documents.lang``, excluding the 20% holdout set."""
    return LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out("doc_id"))
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on ``labels.toxic``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return Lexicon().fit(read_table(spark, data_dir, "documents"), labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag held-out documents for evaluation."""
    predictions = train_language_model(spark, data_dir).identify(
        read_table(spark, data_dir, "documents")
    )
    return predictions.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag held-out documents for evaluation."""
    scored = train_toxicity_lexicon(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, near-duplicate group, and whether deduplication retains it."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-document redaction audit that contains no PII itself.

    The audit counts identifiers by kind, hashes their offsets, and lists all spans as ``kind:start:end``.
    """
    documents = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(documents, find_sensitive_terms(documents)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the ids and decoded text."""
    codec = BytePairCodec.load(spark, tokenizer_path(RANK_FILE, tokenizer_dir))
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(codec.packed("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    ids = load_training_encoder(spark, tokenizer_dir).ids("text")
    write_token_files(
        read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")),
        folder,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def packed_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return each sequence's batch, slot and padded token ids."""
    return pack_texts(
        read_table(spark, data_dir, "documents"),
        load_training_encoder(spark, tokenizer_dir),
    )
