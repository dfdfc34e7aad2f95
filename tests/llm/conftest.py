import base64
import os

import pytest

from tessera.llm.byte_bpe import ByteBpe, default_ranks_path


@pytest.fixture(scope="session")
def ranks():
    with open(default_ranks_path(), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="session")
def bpe(ranks):
    return ByteBpe.of(ranks)


@pytest.fixture(scope="session")
def library_encoding(ranks):
    """The same vocabulary in the tiktoken library."""
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
