"""Predefined queries that run the corpus operators on `<data_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.llm import byte_bpe
from adweir.llm.cross_entropy import score_documents
from adweir.llm.embeddings import find_near_duplicate_vectors
from adweir.llm.language import fit_languages, identify_languages
from adweir.llm.packing import pack_documents
from adweir.llm.simhash import find_near_duplicate_groups
from adweir.llm.spot_signatures import fingerprint, similar_classes
from adweir.llm.staging import broadcast_if_small, stored
from adweir.llm.substrings import remove_repeated_passages
from adweir.llm.texts import sanitize_text
from adweir.llm.token_counts import count_tokens
from adweir.llm.token_ids import count_token_ids
from adweir.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from adweir.llm.vocabulary import PieceVocabulary, read_ranks, resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEPARATOR_ID = 1

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hostname keywords that indicate advertising, gambling, pornography or pharmacy spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# DuckDB query over a `pages` view that computes each page's verdict from the URL rules alone.
URL_RULE_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    normalized = F.trim(
        F.regexp_replace(sanitize_text(), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "words.*", digest)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and not toxic; lower is more similar."""
    labels = read_table(spark, data_dir, "labels")
    target_ids = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    target = broadcast_if_small(stored(target_ids.withColumn("is_good", F.lit(True))))
    docs = (
        read_table(spark, data_dir)
        .select("doc_id", "text")
        .join(target, "doc_id", "left")
    )
    return score_documents(docs, F.col("is_good"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at cosine similarity 0.95 and flag which ones to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and unigram tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir),
        PieceVocabulary.read(resolve_tokenizer_path(PIECE_MODEL)),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to the host link graph."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    encoded = read_table(spark, data_dir).withColumn(
        "ids", byte_bpe.encode("text", ranks)
    )
    return encoded.select(
        "doc_id",
        count_token_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    ranks = read_ranks(resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces = pack_documents(
        read_table(spark, data_dir), ranks, separator_id=SEPARATOR_ID
    )
    digest = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a fingerprint Jaccard similarity threshold of 0.8."""
    fingerprints = read_table(spark, data_dir).withColumn("signatures", fingerprint())
    return similar_classes(fingerprints, threshold=0.8)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(
        docs.filter(~is_held_out),
        PieceVocabulary.read(resolve_tokenizer_path(PIECE_MODEL)),
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
