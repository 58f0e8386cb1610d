"""Public tokenizer files as encoders for use inside tasks.

The driver reads the file once and ships its text, so executors need no
copy of the folder.  Encoders are built once per Python worker.
"""

from __future__ import annotations

import functools
import json
import os
import re

import tiktoken
from tokenizers import Tokenizer

# White space from this length on overruns the stack of tiktoken's matcher.
LONG_SPACE = re.compile(r"\s{50000}")

# The split rule of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, as letter to byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in byte order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def byte_level_encoding(content: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as a tiktoken encoding with the same ids.

    Needs a vocabulary whose merged tokens are numbered in merge order, as
    byte-level BPE files are; a file of another kind raises ``ValueError``.
    """
    spec = json.loads(content)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("a byte-level BPE tokenizer file is needed")
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=4)
def _whole_tokenizer(content: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(content)


def byte_level_ids(content: str, text: str) -> list[int]:
    """The token ids of a text; special tokens in it count as such.

    The fast encoder can't take very long white space; the slower one, which
    gives the same ids, reads such texts.
    """
    if len(text) >= 50_000 and LONG_SPACE.search(text):
        return _whole_tokenizer(content).encode(text, add_special_tokens=False).ids
    return byte_level_encoding(content).encode(text, allowed_special="all")


@functools.lru_cache(maxsize=4)
def word_tokenizer(content: str) -> Tokenizer:
    """A tokenizer that drops white space, so a text has the tokens of its words in turn.

    A tokenizer that keeps white space raises ``ValueError``.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" \n\t") or ids("one  two\nthree") != ids("one") + ids("two") + ids("three"):
        raise ValueError("this tokenizer keeps white space; words can't be counted one by one")
    return tokenizer
