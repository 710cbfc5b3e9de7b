from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickwake.plans import groups


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to test with the public tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch, configure):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
