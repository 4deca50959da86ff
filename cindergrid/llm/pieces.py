"""Pre-tokenization for byte-level BPE: split text into the pieces within which merges are applied."""

import os
import unicodedata
from pathlib import Path

import regex
from tokenizers import Regex, pre_tokenizers

# Split pattern for byte-level vocabularies: contractions, then runs of letters, digits, symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class PreTokenizer:
    """Split text into the matches of a pre-tokenization pattern.

    Regex engines disagree on whether the newest Unicode characters are letters. The rare texts that contain one fall
    back to the slower engine in the tokenizers library, whose Unicode tables the vocabularies are used with.
    """

    def __init__(self, pattern: str = PRETOKENIZE_PATTERN) -> None:
        self._find_all = regex.compile(pattern).findall
        self._library = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._find_all(text)
        return [piece for piece, _ in self._library.pre_tokenize_str(text)]
