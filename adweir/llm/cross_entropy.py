"""Score documents by the cross-entropy difference between a target and a background model.

Implements the criterion from Moore and Lewis, "Intelligent Selection of Language Model Training
Data" (ACL 2010). Both are word bigram models that share the full corpus vocabulary and the same
smoothing. Background counts are scaled to the size of the target. For V words and N tokens:

    P(w)     = (c(w) + unigram_prior) / (N + unigram_prior * V)
    P(w | v) = (c(v w) + bigram_prior * P(w)) / (c(v) + bigram_prior)

The models grow with the corpus, so they are never collected or broadcast. Each block of documents
counts its n-grams locally and hash-partitions them into shards. Each shard sums the partial counts
and responds to each block with the totals. A block requests an n-gram once, whatever its frequency.

In a large corpus, the shard for a common word would still receive a request from every block, and
requests would shrink to single n-grams. To avoid this, requests are tree-aggregated: blocks are
grouped into regions, which merge their requests and forward them like a block would, over as many
levels as needed. The totals propagate back down the same tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.llm.staging import stored
from adweir.llm.texts import (
    TokenizedTexts,
    segment_sums,
    slice_batches,
    sanitize_text,
    hash_words,
)
from adweir.session import get_task_slots

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, "
    "words binary, stream binary, target_tokens bigint, tokens bigint"
)
# `asker` is the requesting block or region. Per level, `new_words` sums to the vocabulary size.
_REQUEST_SCHEMA = "asker bigint, shard bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker bigint, shard bigint, totals binary, new_words bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)

_BLOCK_BYTES = 5 << 20
_TOKENS_PER_SHARD = 1 << 21
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _ModelParams(NamedTuple):
    """Parameters of both models, excluding n-gram counts. Pairs are (target, background)."""

    tokens: np.ndarray
    vocabulary_size: int
    unigram_prior: float
    bigram_prior: float


class _NGrams(NamedTuple):
    """A block's sorted distinct n-gram `keys` (odd for unigrams) and per-token indices into them."""

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray


class _RequestPool:
    """Merged requests for one shard, with their distinct n-grams as sorted `keys`."""

    def __init__(self, requests: pa.Table) -> None:
        request_keys = [_unpack(keys.as_py()) for keys in requests["keys"]]
        self._requests = requests
        self._offsets = np.cumsum([0, *map(len, request_keys)])
        self.keys, self._places = _unique_with_inverse(
            np.concatenate(request_keys).view(np.uint64)
        )

    def counts(self) -> np.ndarray:
        partial_counts = _unpack_count_pairs(self._requests["counts"])
        return np.array(
            [np.bincount(self._places, weights) for weights in partial_counts], int
        )

    def answers(self, totals: np.ndarray, new_words: int) -> pa.Table:
        """Build one response per request, containing the `totals` for the keys it requested."""
        key_indices = [
            self._places[start:end] for start, end in pairwise(self._offsets)
        ]
        return pa.table(
            {
                "asker": self._requests["asker"],
                "shard": self._requests["shard"],
                "totals": [_pack(totals[:, indices]) for indices in key_indices],
                "new_words": [new_words] + [0] * (len(key_indices) - 1),
            }
        )


def score_documents(
    docs: DataFrame,
    in_target: Column,
    *,
    unigram_prior: float = 0.5,
    bigram_prior: float = 200.0,
    fan_in: int = 4_096,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `score` for each row.

    The target model is trained on rows where `in_target` is true, and the background model on all
    rows. `score` is target loss minus background loss, in bits per token, so lower is closer to the
    target. Scoring is leave-one-out, as a document's own counts would inflate the probability of
    its rare n-grams.

    Tokens are lowercased words plus one end-of-sequence (EOS) token; null or empty text has only
    EOS. Rows with null or duplicate ids are treated like any other. With no target rows, every
    score is 0.

    `fan_in` is the approximate maximum requests per group. It affects the plan but not the scores.
    """
    if fan_in < 2:
        raise ConfigError("fan_in must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
        sanitize_text().alias("text"),
    )
    blocks = texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()))
    sizes = blocks.agg(F.count("*"), F.sum("target_tokens"), F.sum("tokens")).first()
    block_count, *token_counts = (size or 0 for size in sizes)
    depth = math.ceil(math.log(max(block_count, 2), fan_in))
    split = math.ceil(
        max(get_task_slots(spark), token_counts[1] / _TOKENS_PER_SHARD) ** (1 / depth)
    )
    regions = [
        math.ceil(block_count ** (1 - level / depth)) for level in range(1, depth)
    ]

    requests = blocks.mapInArrow(partial(_build_count_requests, split), _REQUEST_SCHEMA)
    responses = _answered(requests, regions, split, split)
    vocabulary_size = responses.agg(F.sum("new_words")).first()[0]
    params = _ModelParams(
        np.array(token_counts), vocabulary_size, unigram_prior, bigram_prior
    )

    def score(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(params, block.to_pylist()[0], block_responses)

    losses = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _answered(
    requests: DataFrame, regions: list[int], shards: int, split: int
) -> DataFrame:
    """Tree-aggregate requests across `shards` shards and return the responses.

    `regions` lists the number of regions at each level. Each level divides a shard into `split`
    subshards, so its groups are no larger than those of the level below.
    """
    if not regions:
        return stored(
            requests.groupBy("shard").applyInArrow(
                _respond_from_counts, _RESPONSE_SCHEMA
            )
        )

    def forward(group: pa.Table) -> pa.Table:
        pool = _RequestPool(group)
        region = group["region"][0].as_py()
        return pa.table(_requests(region, pool.keys, pool.counts(), shards * split))

    with_region = requests.withColumn(
        "region", F.pmod(F.xxhash64("asker"), F.lit(regions[0]))
    )
    groups = stored(with_region).groupBy("region", "shard")
    parent_df = _answered(
        groups.applyInArrow(forward, _REQUEST_SCHEMA),
        regions[1:],
        shards * split,
        split,
    )
    parent_groups = parent_df.withColumn("whole", F.expr(f"shard div {split}")).groupBy(
        "asker", "whole"
    )
    return stored(
        groups.cogroup(parent_groups).applyInArrow(
            _respond_from_parent, _RESPONSE_SCHEMA
        )
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BLOCK_BYTES):
        words = TokenizedTexts.of(pc.utf8_lower(batch["text"]))
        eos_id = len(words.distinct)
        lengths = np.diff(words.offsets) + 1
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "in_target": [in_target],
                "lengths": [lengths],
                "words": [_pack(hash_words([*words.distinct.to_pylist(), b"\n"]))],
                "stream": [_pack(np.insert(words.stream, words.offsets[1:], eos_id))],
                "target_tokens": [lengths[in_target].sum()],
                "tokens": [lengths.sum()],
            }
        )


def _extract_ngrams(block: dict) -> _NGrams:
    hashes = _unpack(block["words"]).view(np.uint64)[_unpack(block["stream"])]
    # Each document's EOS token is also the context for the next document's first word.
    bigram_keys = (np.roll(hashes, 1) * _BIGRAM_HASH_MULTIPLIER + hashes) >> 1 << 1
    keys, key_indices = _unique_with_inverse(np.concatenate([hashes | 1, bigram_keys]))
    return _NGrams(keys, *key_indices.reshape(2, -1))


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = distinct.argsort()
    ranks = np.empty(len(distinct), np.int32)
    ranks[order] = np.arange(len(distinct))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def _build_count_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            [block] = batch.slice(row, 1).to_pylist()
            keys, *key_indices = _extract_ngrams(block)
            in_target = np.repeat(block["in_target"], block["lengths"])
            counts = np.zeros((2, len(keys)), np.int64)
            for indices in key_indices:
                counts[0] += np.bincount(indices[in_target], minlength=len(keys))
                counts[1] += np.bincount(indices, minlength=len(keys))
            yield _requests(block["block"], keys, counts, shards)


def _requests(
    asker: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition sorted `keys` and their `counts` into one request per non-empty shard."""
    shard_ids, starts = np.unique((keys >> 32) * shards >> 32, return_index=True)
    shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "asker": np.full(len(shard_ids), asker),
            "shard": shard_ids.astype(np.int64),
            "keys": [_pack(keys[shard_slice]) for shard_slice in shard_slices],
            "counts": [_pack(counts[:, shard_slice]) for shard_slice in shard_slices],
        }
    )


def _respond_from_counts(requests: pa.Table) -> pa.Table:
    pool = _RequestPool(requests)
    return pool.answers(pool.counts(), int(np.count_nonzero(pool.keys & 1)))


def _respond_from_parent(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _RequestPool(requests).answers(
        _unpack_totals(answers), pc.sum(answers["new_words"]).as_py()
    )


def _unpack_totals(answers: pa.Table) -> np.ndarray:
    """Unpack the totals returned to one requester, in key order."""
    return _unpack_count_pairs(answers.sort_by("shard")["totals"])


def _score_block(params: _ModelParams, block: dict, answers: pa.Table) -> pa.Table:
    ngrams = _extract_ngrams(block)
    totals = _unpack_totals(answers)
    lengths = np.array(block["lengths"])
    offsets = np.concatenate([[0], lengths.cumsum()])
    unigram_tf, bigram_tf = (
        _count_ngrams_per_document(idx, offsets) for idx in (ngrams.word, ngrams.pair)
    )
    prev_pos = np.arange(offsets[-1]) - 1
    prev_pos[offsets[:-1]] = offsets[1:] - 1

    train_mask = np.array([block["in_target"], np.ones(len(lengths), bool)])
    train_tokens = params.tokens[:, None] - train_mask * lengths
    prior_tokens = params.unigram_prior * params.vocabulary_size
    unigram_total = np.repeat(train_tokens[0] + prior_tokens, lengths)
    result = {"doc_id": pa.array(block["doc_ids"], pa.int64()), "n_tokens": lengths}
    for model_idx, loss_col in enumerate(["target_loss", "background_loss"]):
        in_train_set = np.repeat(train_mask[model_idx], lengths)
        scale = np.repeat(
            train_tokens[0] / np.maximum(train_tokens[model_idx], 1), lengths
        )
        unigram_counts = scale * (
            totals[model_idx][ngrams.word] - in_train_set * unigram_tf
        )
        probs = scale * (totals[model_idx][ngrams.pair] - in_train_set * bigram_tf)
        probs += (
            params.bigram_prior
            * (unigram_counts + params.unigram_prior)
            / unigram_total
        )
        probs /= unigram_counts[prev_pos] + params.bigram_prior
        result[loss_col] = -segment_sums(np.log2(probs), offsets) / lengths
    return pa.table(result)


def _count_ngrams_per_document(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the term frequency (TF) of each token's n-gram within its document."""
    counts = np.zeros(places.max() + 1, np.int64)
    term_freqs = np.empty_like(places)
    for start, end in pairwise(offsets.tolist()):
        doc_ngrams = places[start:end]
        np.add.at(counts, doc_ngrams, 1)
        term_freqs[start:end] = counts[doc_ngrams]
        counts[doc_ngrams] = 0
    return term_freqs


def _unpack_count_pairs(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [_unpack(blob.as_py()).reshape(2, -1) for blob in packed], axis=1
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers, which suits small or sorted values."""
    downcast = values.astype(np.min_scalar_type(values.max())).reshape(-1, 1)
    planes = np.ascontiguousarray(downcast).view(np.uint8).T
    return bytes([len(planes)]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"u{len(planes)}").ravel().astype(np.int64)
