"""Queries that run each operator with its default settings on a full table in a corpus directory.

The directory holds ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text) as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from tableshift.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from tableshift.llm.chat import format_conversations
from tableshift.llm.embeddings import find_near_duplicate_vectors
from tableshift.llm.language import identify_languages, train_language_model
from tableshift.llm.packing import split_into_pieces, pack_pieces
from tableshift.llm.quality import evaluate_quality
from tableshift.llm.sharding import shuffle_into_shards
from tableshift.llm.simhash import find_near_duplicates
from tableshift.llm.style_tree import extract_main_text
from tableshift.llm.urls import ALLOW, BLOCK, apply_url_rules

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id among its near-duplicates."""
    clusters_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails the base rules and whether it is kept."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), measures=QUALITY_METRICS
    )
    base_failed = expr(
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return quality_df.select("doc_id", *QUALITY_METRICS, base_failed, "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule. Unmatched pages are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Shuffle documents into equal-length shards, and return their positions, sizes and checksums.

    The ``law`` column records that shards are balanced by row count. Changing the number of shards
    requires a full reshuffle, so ``grown_shard`` is always null.
    """
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both results."""
    tokenizer = BpeTokenizer(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("both")).select(
        "doc_id",
        size("both.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("both.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors transitively by cosine similarity, and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for validation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as threads in reply order, with quoted text removed."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each tokenized document piece in the packed sequences."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them to fit a sequence, returning each piece's ids and CRC-32."""
    ids = BpeTokenizer(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).encode_packed("text")
    return split_into_pieces(docs, ids, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
