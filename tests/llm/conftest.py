import os

import pytest

from tickflow.llm import queries


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder with the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir) -> str:
    return queries.tokenizer_path(queries.BYTE_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir) -> str:
    return queries.tokenizer_path(queries.PIECE_MODEL, tokenizer_dir)
