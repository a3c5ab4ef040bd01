"""Tokenizer file loading and the token id dtype."""

import os
from pathlib import Path

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The dtype of token ids in memory and in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    The file is read on the driver and then broadcast, so executors do not need a local copy.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"Give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to its folder."
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
