"""Document fingerprinting and similarity search using spot signatures.

Stop words are frequent in prose and rare in menus and advertisements. A signature is a stop word
(the anchor) plus the next few content words, so a document's fingerprint, its set of signatures,
reflects the prose (Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008). Sets of very different
sizes cannot be similar, so the search partitions them by size. Prefix filtering then prunes pairs
that share none of their rarest signatures before Jaccard similarity is computed.

Everything here uses native DataFrame operations; no rows are processed in Python.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.functions.binding import bind
from adweir.llm.links import add_component_ids
from adweir.llm.staging import broadcast_if_small, keeping_only_result, stored
from adweir.llm.texts import sanitize_text
from adweir.operators.lookup import join_lookup, salted_join

# Articles, forms of "to be", and the most common prepositions and conjunctions, by language.
_COMMON_WORDS = {
    "de": "der die das den des ein eine ist sind war und in von zu mit auf für",
    "en": "a an the is are was were be and of to in that for with",
    "es": "el la los las un una es son y de del en que por con para",
    "fr": "le la les un une des est sont et de du en que dans pour",
}
ANCHORS = frozenset(" ".join(_COMMON_WORDS.values()).split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ROUNDING_TOLERANCE = 1e-9


def fingerprint(
    text: Column | str = "text",
    anchors: Collection[str] = ANCHORS,
    chain_words: int = 2,
) -> Column:
    """Return sorted, distinct hashes of each anchor plus its next `chain_words` non-anchor words.

    Words are lowercased runs of letters and digits. Chains may be truncated at the end of the text.
    If the text has no anchors, every word is treated as one. Null text, or text with no words, has
    no signatures.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(sorted(anchors))

    def extract_signatures(words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, i: F.when(is_anchor(word), i)
        )
        return bind(anchor_positions, lambda positions: hash_chains(words, positions))

    def hash_chains(words: Column, anchor_positions: Column) -> Column:
        def hash_anchor_chains(content_words: Column) -> Column:
            # The nth anchor, at position i in the text, is preceded by i - n content words.
            return F.transform(
                F.array_compact(anchor_positions),
                lambda i, n: _hash_word_chain(
                    content_words, i - n, chain_words, F.get(words, i)
                ),
            )

        content_words = F.filter(
            words, lambda _, i: F.get(anchor_positions, i).isNull()
        )
        fallback = F.transform(
            words, lambda word, i: _hash_word_chain(words, i + 1, chain_words, word)
        )
        has_anchor = F.exists(anchor_positions, lambda position: position.isNotNull())
        return F.when(has_anchor, bind(content_words, hash_anchor_chains)).otherwise(
            fallback
        )

    words = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0)
    return F.sort_array(F.array_distinct(bind(words, extract_signatures)))


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as a string of space-separated hexadecimal signatures."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Return null without comparing the sets if their sizes alone rule out reaching `min_similarity`.
    """
    sizes = F.size(left), F.size(right)
    upper_bound = F.coalesce(
        F.try_divide(F.least(*sizes), F.greatest(*sizes)), F.lit(1.0)
    )
    overlap = F.size(F.array_intersect(left, right))
    jaccard = bind(
        overlap, lambda n: F.coalesce(F.try_divide(n, sum(sizes) - n), F.lit(1.0))
    )
    return F.when(upper_bound >= min_similarity, jaccard)


@keeping_only_result
def similar_classes(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents by similar `signatures`, returning `doc_id` and `class_id` for each row.

    `class_id` is the smallest `doc_id` in the row's connected component, where edges connect
    fingerprints with Jaccard similarity of at least `threshold`. The search is exact. Identical
    fingerprints, including empty ones, always share a class. A row with a null id adds no edges; it
    gets the class of a document with an identical fingerprint, or null if there is none.
    """
    if not 0 < threshold <= 1:
        raise ConfigError("threshold must be above 0 and at most 1")
    dedup_key = {
        name: F.xxhash64(F.lit(name), "signatures") for name in ("hash", "second_hash")
    }
    df = stored(
        prints.select(F.col("doc_id").cast("bigint"), "signatures").withColumns(
            dedup_key
        )
    )
    rows_with_id = df.filter("doc_id IS NOT NULL")
    nodes = rows_with_id.groupBy(*dedup_key).agg(F.min("doc_id").alias("node"))
    nodes = stored(
        nodes.withColumn("shares_id", F.count("*").over(Window.partitionBy("node")) > 1)
    )
    representatives = broadcast_if_small(nodes.withColumnRenamed("node", "doc_id"))
    sets = rows_with_id.join(representatives, ["doc_id", *dedup_key])
    sets = stored(
        _filter_candidate_sets(sets.withColumnRenamed("doc_id", "node"), threshold)
    )

    components = stored(
        add_component_ids(nodes, _find_similarity_edges(sets, threshold))
    )
    labelled = join_lookup(df.drop("signatures"), components, list(dedup_key), "left")
    return labelled.select("doc_id", F.col("component_id").alias("class_id"))


def _filter_candidate_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Prune sets in which the fraction of signatures found in no other set exceeds 1 - `threshold`.

    This applies to most of a corpus, and counting only even-valued signatures is enough to detect
    most cases. Undetected sets, and sets that share an id with another, remain candidates.
    """
    exploded = sets.select("node", F.explode("signatures").alias("signature"))
    sampled = exploded.filter("signature % 2 = 0")
    counts = sampled.groupBy("signature").agg(
        F.min("node").alias("node"), F.count("*").alias("uses")
    )
    unique_counts = stored(
        counts.filter("uses = 1").groupBy("node").agg(F.count("*").alias("unique"))
    )
    max_unique = F.size("signatures") * (1 - threshold) + _ROUNDING_TOLERANCE
    return (
        sets.join(broadcast_if_small(unique_counts), "node", "left")
        .filter((F.zeroifnull("unique") <= max_unique) | F.col("shares_id"))
        .select("node", "hash", "signatures")
        .distinct()
    )


def _find_similarity_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges to put every pair of similar sets in the same component.

    The first pass compares each member of a posting list only with the list's smallest node, which
    connects a near-duplicate group in linear time. The second pass compares members that are still
    in different components.
    """
    postings = stored(_build_postings(sets, threshold))
    bounds = postings.groupBy("list").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    members = stored(
        salted_join(postings, bounds.filter("other < last"), ["list"], "inner")
    )
    initial_edges = _verify_pairs(members.filter("node != other"), sets, threshold)

    components = stored(
        add_component_ids(sets.select("node").distinct(), initial_edges)
    )
    labelled = stored(members.drop("other", "last").join(components, "node"))
    return components.union(
        _verify_pairs(_find_cross_component_pairs(labelled, threshold), sets, threshold)
    )


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, under its own size partition and the next.

    Two similar sets are at most one partition apart and must share a signature in their prefixes,
    the rarest 1 - `threshold` fraction of each set. `list` identifies the posting list, and `rest`
    counts the remaining signatures, including the indexed one.
    """
    size = F.size("signatures").alias("size")
    exploded = sets.select(
        "node", "hash", size, F.explode("signatures").alias("signature")
    )
    counted = salted_join(
        exploded, exploded.groupBy("signature").count(), ["signature"], "inner"
    )
    rarest_first = Window.partitionBy("node", "hash").orderBy("count", "signature")
    ranked = counted.withColumn(
        "rest", F.col("size") + 1 - F.row_number().over(rarest_first)
    )
    in_prefix = F.col("rest") >= F.col("size") * threshold - _ROUNDING_TOLERANCE
    size_partition = F.floor(F.ln("size") / (_ROUNDING_TOLERANCE - math.log(threshold)))
    list_ids = F.explode(
        F.array(*(F.xxhash64("signature", size_partition + i) for i in (0, 1)))
    )
    postings = ranked.filter(in_prefix & (F.col("count") > 1))
    return postings.select("node", "size", "rest", list_ids.alias("list"))


def _find_cross_component_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that share a posting list but belong to different components.

    Both sets must have enough remaining signatures to reach `threshold`. Pairs within a list's
    largest component are never generated, even as intermediate rows.
    """
    component_sizes = postings.groupBy("list", "component_id").count()
    list_stats = component_sizes.groupBy("list").agg(
        F.max_by("component_id", "count").alias("largest"), F.count("*").alias("parts")
    )
    members = stored(
        salted_join(postings, list_stats.filter("parts > 1"), ["list"], "inner")
    )
    outside_largest = members.filter("component_id != largest")
    other_members = members.select("list", "node", "component_id", "size", "rest").toDF(
        "list", "other", "other_component", "other_size", "other_rest"
    )
    min_overlap = (F.col("size") + F.col("other_size")) * threshold / (
        1 + threshold
    ) - _ROUNDING_TOLERANCE
    return join_lookup(other_members, outside_largest, ["list"]).filter(
        (F.col("component_id") != F.col("other_component"))
        & (F.least("rest", "other_rest") >= min_overlap)
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pair_key = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    other_sets = sets.select(
        F.col("node").alias("other"), F.col("signatures").alias("others")
    )
    joined = salted_join(
        stored(pairs.select(*pair_key).distinct()), other_sets, ["other"], "inner"
    )
    similarity = jaccard_similarity(F.col("signatures"), F.col("others"), threshold)
    return stored(
        joined.join(sets, "node")
        .filter(similarity >= threshold)
        .select("node", "other")
    )


def _hash_word_chain(
    words: Column, start: Column, length: int, anchor: Column
) -> Column:
    return F.xxhash64(
        anchor, *(F.get(words, start + offset) for offset in range(length))
    )
