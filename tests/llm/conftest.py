import base64
import os
from pathlib import Path

import pytest
import tiktoken

from claimflow.llm.bpe import SPLIT_PATTERN
from claimflow.llm.corpus import VOCABULARY_FILE


@pytest.fixture(scope="session")
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "training", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
