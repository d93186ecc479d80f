import zlib

import numpy as np
import pytest

from adweir.llm import queries
from adweir.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
)

# Derive a second synthetic language from the first by character substitution.
OTHER_LANGUAGE_CHAR_MAP = str.maketrans("bklmnrstvzaeiou", "pgdwfchjxqyüöäé")


def make_labelled_df(spark, rows):
    return make_df(spark, rows, text="string", lang="string")


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [(generate_text(n, 100), "aa") for n in range(200)] + [
        (None, "aa"),
        ("Привет мир", None),
    ]
    rows += [
        (generate_text(n, 100).translate(OTHER_LANGUAGE_CHAR_MAP), "bb")
        for n in range(10)
    ] * 2
    return fit_languages(make_labelled_df(spark, rows), pieces, sample_per_language=40)


def test_edge_case_rows_get_known_language_only_if_they_contain_letters(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    ids_without_letters = {
        doc_id
        for doc_id, text in make_edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    }
    assert (
        len(predictions) == len(make_edge_case_rows()) and len(ids_without_letters) == 4
    )
    for doc_id, language, score in predictions:
        if doc_id in ids_without_letters:
            assert (language, score) == ("und", 0)
        else:
            assert language in ("aa", "bb") and 0 <= score <= 1


def test_filter_keeps_only_known_languages(spark, model):
    known_language_rows = [
        (1, generate_text(500, 8).upper()),
        (2, generate_text(501, 8).translate(OTHER_LANGUAGE_CHAR_MAP)),
    ]
    docs_df = make_documents_df(
        spark,
        [*known_language_rows, (3, "Привет мир, как дела"), (4, "12 34"), (5, None)],
    )
    assert collect_multiset(
        filter_by_language_score(docs_df, model)
    ) == collect_multiset(make_documents_df(spark, known_language_rows))
    predictions_df = identify_languages(
        make_documents_df(spark, known_language_rows), model
    )
    assert collect_multiset(predictions_df, "doc_id", "lang_pred") == {
        (1, "aa"): 1,
        (2, "bb"): 1,
    }


def test_duplicates_do_not_dominate_training_sample(spark, pieces):
    rows = [(generate_text(n, 100), "aa") for n in range(5)]
    rows += [
        (generate_text(n, 100).translate(OTHER_LANGUAGE_CHAR_MAP), "bb")
        for n in range(5)
    ]
    rows += [("404", "bb")] * 5_000
    model = fit_languages(
        make_labelled_df(spark, rows), pieces, sample_per_language=10, iterations=1
    )
    docs_df = make_documents_df(
        spark, [(1, generate_text(501, 30).translate(OTHER_LANGUAGE_CHAR_MAP))]
    )
    assert collect_multiset(
        identify_languages(filter_by_language_score(docs_df, model), model), "lang_pred"
    ) == {("bb",): 1}
    assert np.exp(model.log_priors) == pytest.approx([5 / 11, 6 / 11])


def test_tie_resolves_to_first_language(spark, pieces):
    tied_model = fit_languages(
        make_labelled_df(spark, [("la", "y"), ("la", "x")]), pieces, iterations=1
    )
    [prediction] = identify_languages(
        make_documents_df(spark, [(1, "la la")]), tied_model
    ).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "x",
        pytest.approx(0.5, abs=1e-3),
    )


def test_handles_empty_input_and_empty_training_data(spark, pieces, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_languages(make_labelled_df(spark, []), pieces)
    docs_df = make_documents_df(spark, [(1, "word"), (2, "42")])
    assert collect_multiset(
        identify_languages(docs_df, untrained_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert collect_multiset(
        filter_by_language_score(docs_df, untrained_model), "doc_id"
    ) == {(1,): 1}


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    predictions = queries.language_identification(spark, corpus_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in corpus
    }
    assert {row.doc_id: row.held_out for row in predictions} == expected_held_out
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
