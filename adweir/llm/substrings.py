"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each word k-gram is an edge from its first k-1 words to its last k-1, so a document is a walk
through the graph and a duplicate passage is a path shared by several documents.

1. Split each walk into segments of edges that share a minimizer, as in Chikhi, Limasset and
   Medvedev, "Compacting de Bruijn Graphs from Sequencing Data Quickly and in Low Memory" (2016).
   Equal edges have equal minimizers, so a segment whose minimizer occurs in only one document is
   filtered out as a single row. If all segments of a minimizer are identical, each becomes one
   step of its walk. Otherwise the graph branches, and the segments are expanded into single edges.
2. Join on shared nodes to merge repeated steps into paths that no walk enters or leaves midway.
3. Locate each occurrence of a path in its document by offset and length, and compare occurrences
   by a SHA-256 digest of their words. Text is never removed based on the graph hashes alone.

Documents that share a passage are combined only through partial aggregates and skew-safe joins,
no matter how many there are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.llm.staging import stored
from adweir.llm.texts import (
    flat_map_texts,
    select_id_and_text,
    sanitize_text,
    make_unique_column_name,
    hash_words,
)
from adweir.operators.lookup import join_lookup

WINDOW_WORDS = 50

# A step is a run of `edges` consecutive edges. Its source and target nodes cover all its words.
_STEP_KEY = ("source", "target", "edges")
_STEP_SCHEMA = "start int, edges int, source bigint, target bigint"
# The text hash distinguishes rows with the same id.
_ROW_KEY = ["doc_id", "text_key"]
_DIGEST_BYTES = 16
_WORD_AND_SPACE_PATTERN = re.compile(rb"\s*\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = WINDOW_WORDS, report: str = "words"
) -> DataFrame:
    """Remove duplicate passages from `text` and add a `report` struct of `n_words` and `n_removed`.

    Words are delimited by ASCII whitespace. A word and its trailing whitespace are removed if it is
    part of `window_words` consecutive words that also appear in a document with a smaller id. All
    other text, including nulls, is unchanged, and no rows are dropped. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from deduplication.
    """
    if window_words < 2:
        raise ConfigError("a window needs at least two words")
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_key", F.hash("text"))
    )
    steps = _find_candidate_steps(texts, window_words)
    paths = stored(compact_paths(stored(_find_repeated_steps(steps))))
    occurrences = join_lookup(steps, paths, _STEP_KEY).select(
        *_ROW_KEY,
        "start",
        (F.col("path_edges") + window_words - 1).cast("int").alias("length"),
    )
    return _remove_repeated_spans(
        docs, stored(_verify_repeated_spans(texts, stored(occurrences))), report
    )


def compact_paths(repeated_steps: DataFrame) -> DataFrame:
    """Return the first step and `path_edges` of each maximal non-branching path of repeated steps.

    A step continues another if its source is the other's target and both occur in exactly the same
    walks. The steps of a path are therefore consecutive in the first document that contains them.
    """
    predecessors = repeated_steps.select(
        F.col("target").alias("source"), "walks", F.col("walks_out").alias("walks_in")
    ).withColumn("continues", F.lit(True))
    joined = repeated_steps.join(predecessors, ["source", "walks", "walks_in"], "left")
    doc_window = Window.partitionBy(*_ROW_KEY).orderBy("start")
    with_path_ids = joined.withColumn(
        "path", F.count_if(F.col("continues").isNull()).over(doc_window)
    )
    return (
        with_path_ids.groupBy(*_ROW_KEY, "path")
        .agg(
            *(F.min_by(name, "start").alias(name) for name in _STEP_KEY),
            F.sum("edges").alias("path_edges"),
        )
        .drop(*_ROW_KEY, "path")
    )


def _find_candidate_steps(texts: DataFrame, window_words: int) -> DataFrame:
    """Return steps, with row key and `start`, that cover every edge shared between documents."""
    weights = (
        np.random.default_rng(0).integers(2**64, size=window_words - 1, dtype=np.uint64)
        | 1
    )
    segment_schema = f"{_STEP_SCHEMA}, minimizer bigint"
    segments = stored(
        flat_map_texts(
            texts, _ROW_KEY, partial(_split_by_minimizer, weights), segment_schema
        )
    )

    step_hash = F.xxhash64(*_STEP_KEY)
    minimizers = segments.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min(step_hash) < F.max(step_hash)).alias("branches"),
    )
    shared_minimizers = stored(minimizers.filter("shared").drop("shared"))
    candidates = stored(
        join_lookup(segments, shared_minimizers, ["minimizer"]).drop("minimizer")
    )

    branching_texts = texts.join(
        _collect_spans_per_row(candidates.filter("branches"), "edges"), _ROW_KEY
    )
    single_edges = flat_map_texts(
        branching_texts,
        _ROW_KEY,
        partial(_expand_spans_to_edges, weights),
        _STEP_SCHEMA,
    )
    return (
        candidates.filter("NOT branches")
        .drop("branches")
        .unionByName(stored(single_edges))
    )


def _find_repeated_steps(steps: DataFrame) -> DataFrame:
    """Return the first occurrence of each cross-document step, with checksums of all positions."""
    step_stats = steps.groupBy(*_STEP_KEY).agg(
        F.min(F.struct(*_ROW_KEY, "start")).alias("first"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("walks"),
        F.sum(F.hash(*_ROW_KEY, "start")).alias("walks_in"),
        F.sum(F.hash(*_ROW_KEY, F.col("start") + F.col("edges"))).alias("walks_out"),
    )
    repeated_steps = step_stats.filter("first.doc_id < last_doc")
    return repeated_steps.select(
        *_STEP_KEY, "first.*", "walks", "walks_in", "walks_out"
    )


def _verify_repeated_spans(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the spans whose digest matches a span in a document with a smaller id."""
    texts_with_spans = texts.join(
        _collect_spans_per_row(occurrences, "length"), _ROW_KEY
    )
    spans = stored(
        flat_map_texts(
            texts_with_spans,
            _ROW_KEY,
            _hash_spans,
            "start int, length int, digest binary",
        )
    )
    owners = stored(spans.groupBy("digest").agg(F.min("doc_id").alias("owner")))
    repeated_spans = join_lookup(spans, owners, ["digest"]).filter("owner < doc_id")
    return repeated_spans.select(*_ROW_KEY, "start", "length")


def _collect_spans_per_row(spans: DataFrame, length_column: str) -> DataFrame:
    """Collect each row's spans into a flat `spans` array of alternating starts and lengths."""
    pairs = F.collect_list(F.array("start", length_column))
    return spans.groupBy(*_ROW_KEY).agg(F.flatten(pairs).alias("spans"))


def _remove_repeated_spans(
    docs: DataFrame, repeated_spans: DataFrame, report: str
) -> DataFrame:
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans_from_text, texts.cast(pa.binary()), spans), result_type
        )

    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    remove_spans_udf = F.arrow_udf(
        remove_spans, "text string, n_words bigint, n_removed bigint"
    ).asNondeterministic()

    temp_name = make_unique_column_name(docs, f"{report.lower()}_spans")
    temp_col = F.col(temp_name)
    spans_per_row = _collect_spans_per_row(repeated_spans, "length").select(
        F.struct("*").alias(temp_name)
    )
    join_condition = (F.col("doc_id") == temp_col["doc_id"]) & (
        F.hash(sanitize_text()) == temp_col["text_key"]
    )
    joined = docs.join(spans_per_row, join_condition, "left").withColumn(
        temp_name, remove_spans_udf(sanitize_text(), temp_col["spans"])
    )
    output_columns = {
        "text": F.coalesce(temp_col["text"], "text"),
        report: temp_col.dropFields("text"),
    }
    return joined.withColumns(output_columns).drop(temp_name)


def _hash_ngrams(word_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hash every word n-gram, where n is the number of weights."""
    return np.correlate(word_hashes, weights).view(np.int64)


def _split_by_minimizer(weights: np.ndarray, text: bytes) -> list[np.ndarray] | None:
    word_hashes = hash_words(text.split())
    node_words = len(weights)
    if len(word_hashes) <= node_words:
        return None
    minimizer_words = 2 * node_words // 5 + 1
    ngram_hashes = _hash_ngrams(word_hashes, weights[:minimizer_words])
    minimizers = sliding_window_view(ngram_hashes, len(word_hashes) - node_words).min(
        axis=0
    )
    positions = np.arange(len(minimizers))
    run_starts = np.maximum.accumulate(
        np.where(minimizers != np.roll(minimizers, 1), positions, 0)
    )
    # Cap the segment length: in periodic text a minimizer run can exceed what two nodes cover.
    starts = np.flatnonzero((positions - run_starts) % node_words == 0)
    ends = np.append(starts[1:], len(positions))
    nodes = _hash_ngrams(word_hashes, weights)
    return [starts, ends - starts, nodes[starts], nodes[ends], minimizers[starts]]


def _expand_spans_to_edges(
    weights: np.ndarray, text: bytes, spans: list[int]
) -> list[np.ndarray]:
    nodes = _hash_ngrams(hash_words(text.split()), weights)
    starts = np.flatnonzero(_covered(spans, len(nodes) - 1))
    return [starts, np.ones_like(starts), nodes[starts], nodes[starts + 1]]


def _hash_spans(text: bytes, spans: list[int]) -> list[np.ndarray]:
    words = text.split()
    normalized = memoryview(b" ".join(words))
    word_offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    starts, lengths = np.reshape(spans, (-1, 2)).T
    bounds = zip(word_offsets[starts].tolist(), word_offsets[starts + lengths].tolist())
    digests = [
        hashlib.sha256(normalized[start : end - 1]).digest()[:_DIGEST_BYTES]
        for start, end in bounds
    ]
    return [starts, lengths, np.array(digests, object)]


def _remove_spans_from_text(
    text: pa.Scalar, spans: pa.Scalar
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None if unchanged), original word count and removed word count."""
    if not spans.is_valid:
        return None, len(text.as_py().split()), 0
    words = _WORD_AND_SPACE_PATTERN.findall(text.as_py())
    is_removed = _covered(spans.values.to_numpy(), len(words))
    return (
        b"".join(compress(words, (~is_removed).tolist())),
        len(words),
        int(is_removed.sum()),
    )


def _covered(spans: Sequence[int], size: int) -> np.ndarray:
    """Return a `size`-element mask of the positions in `spans` (alternating starts and lengths)."""
    starts, lengths = np.reshape(spans, (-1, 2)).T
    start_counts = np.bincount(starts, minlength=size)[:size]
    end_counts = np.bincount(starts + lengths, minlength=size)[:size]
    return np.cumsum(start_counts - end_counts) > 0
