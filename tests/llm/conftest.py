from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wardcast.llm.queries import BYTE_LEVEL_VOCABULARY
from wardcast.llm.tokenizing import ByteLevelTokenizer, tokenizer_path


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer(spark) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(spark, tokenizer_path(BYTE_LEVEL_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs by encoding a whole text with the `tokenizers` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_path(BYTE_LEVEL_VOCABULARY))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
