"""Build training sequences: language filtering, SimHash and substring deduplication, and packing.

Each stage consumes the previous stage's full output. All but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.llm.language import fit_languages, filter_by_language_score
from adweir.llm.packing import pack_documents
from adweir.llm.queries import PACKING_TOKENIZER, PIECE_MODEL, SEPARATOR_ID, read_table
from adweir.llm.simhash import drop_near_duplicates
from adweir.llm.staging import stored
from adweir.llm.substrings import remove_repeated_passages
from adweir.llm.texts import make_unique_column_name
from adweir.llm.vocabulary import PieceVocabulary, read_ranks, resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the labelled languages and drop documents that clearly match none of them."""
    return filter_by_language_score(
        docs,
        fit_languages(docs, PieceVocabulary.read(resolve_tokenizer_path(PIECE_MODEL))),
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, and drop documents this leaves empty."""
    stats_col = make_unique_column_name(docs, "words")
    stats = F.col(stats_col)
    modified = stats["n_removed"] > 0
    df = remove_repeated_passages(docs, window_words=50, report=stats_col)
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", F.when(modified, F.length("text")).otherwise(df["n_chars"])
        )
    return df.filter(~modified | (stats["n_removed"] < stats["n_words"])).drop(
        stats_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    ranks = read_ranks(resolve_tokenizer_path(PACKING_TOKENIZER))
    chunks_df = pack_documents(docs, ranks, separator_id=SEPARATOR_ID)
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, storing what each hands to the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
