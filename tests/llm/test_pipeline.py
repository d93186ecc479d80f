import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from adweir.llm.queries import PACKING_TOKENIZER
from adweir.llm.staging import stored
from adweir.llm.token_ids import ID_TYPE
from adweir.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    mutate_text,
    make_df,
    generate_text,
)

COLUMNS = {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    long_text = generate_text(1, 20_000)
    shared_passage = generate_text(2, 60)
    clean_docs = {doc_id: generate_text(doc_id, 150) for doc_id in range(10, 30)} | {
        1: long_text,
        None: generate_text(5, 20),
    }
    clean_docs[2] = f"{generate_text(3, 200)} {shared_passage}"
    overlapping_docs = {
        40: f"{shared_passage} {generate_text(4, 200)}",
        41: shared_passage,
    }
    duplicate_docs = {50: long_text, 51: mutate_text(long_text, 1, 1)}
    rejected_docs = {60: None, 61: "", 62: "12 34"}
    texts = clean_docs | overlapping_docs | duplicate_docs | rejected_docs
    rows = [
        (doc_id, text, "aa" if doc_id != 11 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = make_df(spark, [*rows, rows[0]], **COLUMNS)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    final_docs = clean_docs | {40: generate_text(4, 200)}
    for (_, stage), expected in zip(
        filter_stages,
        [
            clean_docs | overlapping_docs | duplicate_docs,
            clean_docs | overlapping_docs,
            final_docs,
        ],
    ):
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert set(collect_multiset(docs_df.drop("lang"))) == {
            (doc_id, text, len(text), *CONFLICTING_COLUMNS)
            for doc_id, text in expected.items()
        }

    packed_ids = dict.fromkeys(final_docs, b"")
    for piece in pack(spark, docs_df, "").orderBy("start").collect():
        packed_ids[piece.doc_id] += piece.token_ids
    decode = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER))).decode
    assert {
        doc_id: decode(np.frombuffer(ids, ID_TYPE)[:-1])
        for doc_id, ids in packed_ids.items()
    } == final_docs


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(pa.schema(COLUMNS).empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
