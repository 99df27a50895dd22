"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
from array import array
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_SIMPLE_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?]?)")
_PROBE_TEXT = f" Tokens, \t WORDS\r\nand it's <|endoftext|>Été! 12 {_LATIN_LETTERS}: {' '.join(_LATIN_LETTERS)} a; b? c. "


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer definition to send to the executors. Defaults to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that ignores whitespace and case encodes a word identically in any context. In that case
    each distinct word is encoded once, and simple words go directly to the tokenizer's model, which is
    several times faster. A probe text checks whether this fast path applies; if not, texts are encoded whole.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge, self._ending_ids = self._tokenizer.model.tokenize, cache(
            self._text_ids
        )
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._byte_spelling = {
            ord(letter): byte_level.pre_tokenize_str(letter)[0][0]
            for letter in _LATIN_LETTERS
        }
        self.goes_by_words = self._by_words(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._text_ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return a list of uint32 token ids for each text. ``texts`` must not contain nulls."""
        return (
            self._by_words(texts)
            if self.goes_by_words
            else _to_list_array(map(self._text_ids, texts.to_pylist()))
        )

    def _by_words(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        word_offsets = word_lists.offsets
        words = word_lists.flatten().dictionary_encode()
        ids = _to_list_array(map(self._word_ids, words.dictionary.to_pylist())).take(
            words.indices
        )
        return pa.LargeListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _word_ids(self, word: str) -> list[int]:
        if not (match := _SIMPLE_WORD.fullmatch(word)):
            return self._text_ids(word)
        letters = match[1].lower()
        tokens = self._merge(
            letters if letters.isascii() else letters.translate(self._byte_spelling)
        )
        return [token.id for token in tokens] + self._ending_ids(match[2])

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    values, offsets = array("I"), array("q", [0])
    for token_ids in id_lists:
        values.fromlist(token_ids)
        offsets.append(len(values))
    return pa.LargeListArray.from_arrays(
        np.asarray(offsets), np.asarray(values, np.uint32)
    )
