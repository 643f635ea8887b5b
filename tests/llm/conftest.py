import os
from pathlib import Path

import pytest

from cutline.llm import staging


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every size-checked join onto the non-broadcast path used for large corpora."""
    monkeypatch.setattr(staging, "BROADCAST_ROWS", -1)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
