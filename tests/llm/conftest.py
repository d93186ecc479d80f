import pyarrow.parquet as pq
import pytest

from adweir.llm.queries import PIECE_MODEL
from adweir.llm.vocabulary import PieceVocabulary, resolve_tokenizer_path
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def corpus_dir():
    return str(get_data_folder("sf0.001"))


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents keyed by doc_id."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def pieces():
    return PieceVocabulary.read(resolve_tokenizer_path(PIECE_MODEL))
