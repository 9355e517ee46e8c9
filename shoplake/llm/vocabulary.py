"""Byte-level BPE vocabularies and the splitting of texts before encoding."""

from __future__ import annotations

import json
import re
from functools import lru_cache

#: Unicode white space, as the tokenizers' split patterns understand ``\s``.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A word with its leading space, or white space that belongs to no word.
#: Byte-level BPE never merges across these chunks, so that each distinct
#: chunk needs encoding once.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: The split pattern of the byte-level BPE vocabularies.
PRETOKEN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves, the others follow in order
    from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def added_tokens(path: str) -> dict[str, int]:
    """Token id by the literal it stands for, such as an end-of-text mark.

    A text is split at these literals before anything else."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens", [])}


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> dict[bytes, int]:
    """Token id by the bytes it stands for, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    added = {t["content"] for t in model.get("added_tokens", [])}
    byte = byte_of_character()
    return {
        bytes(byte[c] for c in word): i for word, i in model["model"]["vocab"].items() if word not in added
    }
