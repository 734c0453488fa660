"""Read byte-level vocabularies in the `.tiktoken` format: one Base64-encoded token and its rank per line."""

import os
from base64 import b64decode
from pathlib import Path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(
    filename: str = MULTILINGUAL_VOCABULARY, directory: str | None = None
) -> dict[bytes, int]:
    """Load the token-to-rank mapping. `directory` defaults to `$TOKENIZER_DIR`; executors do not need access to it."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    lines = Path(directory, filename).read_bytes().splitlines()
    ranks = {
        b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{filename} cannot spell every text: it lacks a piece for some byte."
        )
    return ranks
