from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adweir.llm.links import assign_tiles
from adweir.llm.staging import keeping_only_result, stored
from adweir.llm.texts import TokenizedTexts, iter_text_slices
from adweir.storage.location import Location
from tests.llm.support import split_words

text_lists = st.lists(st.text("ab \n\x0b\x1c\xa0", max_size=9), max_size=8)


@settings(deadline=None)
@given(text_lists, st.integers(1, 20))
def test_slices_cover_all_texts_and_respect_target_size(texts, target_bytes):
    batches = [
        texts[text_slice]
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(
        batch and len("".join(batch[:-1]).encode()) <= target_bytes for batch in batches
    )


@settings(deadline=None)
@given(text_lists)
def test_tokenization_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    decoded_words = [
        word.decode() for word in tokenized.distinct.take(tokenized.stream).to_pylist()
    ]
    actual = [
        decoded_words[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]
    assert actual == [split_words(text) for text in texts]


def test_small_tiles_cover_all_pairs_in_large_group(spark):
    members_df = spark.range(130).selectExpr(
        "id AS node", "if(id < 120, 0, id) AS group"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, block_rows=15).collect():
        tiles[row.group, row.low_block, row.high_block].append(row.node)
    pair_counts = Counter(
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    )
    assert set(pair_counts) == set(combinations(range(120), 2))
    assert max(map(len, tiles.values())) < 50


def test_cleanup_removes_only_tables_staged_by_decorated_function(spark):
    input_df = stored(spark.range(3))
    intermediate_dfs = []

    @keeping_only_result
    def double_ids(df):
        intermediate_dfs.append(stored(df.selectExpr("2 * id AS id")))
        return intermediate_dfs[0]

    assert (
        sorted(double_ids(input_df).collect()) == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert not any(
        Location(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )
