import os

import pytest
from tokenizers import Tokenizer

from tickloom.llm.tokens import load_vocabulary


@pytest.fixture(scope="session", params=["backtracking", "compiled"])
def vocabulary(request):
    return load_vocabulary(compiled=request.param == "compiled")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
