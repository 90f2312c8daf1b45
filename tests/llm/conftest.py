"""Fixtures for the sample corpus and the reference tokenizers from upstream libraries."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dutybook.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE
from dutybook.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import run_corpus_sql
from tests.support import collect_tuples


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    return collect_tuples(
        run_corpus_sql("SELECT doc_id, text FROM documents", sample_dir)
    )


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, int]:
    return dict(
        collect_tuples(run_corpus_sql("SELECT doc_id, quality FROM labels", sample_dir))
    )


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def bpe_ids(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def piece_library(piece_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_path)
