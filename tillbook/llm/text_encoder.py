"""Encode batches of text with a tokenizer file from the ``tokenizers`` library, without adding special tokens."""

import string
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.workers import ArrayMemoCache

WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic letters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() < 1 << 16 else "<u4"
        )

    def __call__(self, texts: pa.StringArray) -> list[bytes]:
        """Return the token ids of each text, packed as ``id_type``."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]


class WordEncoder(TextEncoder):
    """Caches the encoding of each distinct word, which is much faster than encoding full texts.

    Results are exact only for tokenizers that discard whitespace and never merge across it.
    If the tokenizer is detected to be case-insensitive or to split off punctuation, ``Word,`` is
    assembled from the cached ids of ``word`` and ``,``.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._parts = ArrayMemoCache(self._encode_many)
        self._ignores_case = self._pieces(string.ascii_uppercase) == self._pieces(
            string.ascii_lowercase
        )
        self._endings = "".join(
            char
            for char in string.punctuation
            if self._pieces(f"a{char}") == ["a", char]
        )
        self._last_letters = pa.array(
            [letter for letter in _LETTERS if self._pieces(f"{letter}.")[1:] == ["."]],
            pa.string(),
        )
        added_token_stems = (
            token.content.rstrip(self._endings)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        may_split_added_token = any(
            not stem or stem.isalpha() for stem in added_token_stems
        )
        self._words = (
            self._parts if may_split_added_token else ArrayMemoCache(self._from_parts)
        )

    def __call__(self, texts: pa.StringArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, self._words(words.values)), b""
        ).to_pylist()

    def _from_parts(self, words: pa.StringArray) -> pa.BinaryArray:
        stems = pc.ascii_rtrim(words, self._endings)
        is_splittable = pc.and_(
            pc.utf8_is_alpha(stems),
            pc.is_in(pc.utf8_slice_codeunits(stems, -1), self._last_letters),
        )
        prefixes = pc.if_else(
            is_splittable, pc.ascii_lower(stems) if self._ignores_case else stems, words
        )
        suffixes = pc.if_else(
            is_splittable,
            pc.replace_substring_regex(words, "^[^[:punct:]]+", "", max_replacements=1),
            "",
        )
        token_ids = self._parts(pa.concat_arrays([prefixes, suffixes]))
        return pc.binary_join_element_wise(
            token_ids[: len(words)], token_ids[len(words) :], b""
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text``, returning the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    def _encode_many(self, words: pa.StringArray) -> pa.BinaryArray:
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        return pa.concat_arrays(
            [self._encode(words.slice(start, WORDS_PER_CALL)) for start in batch_starts]
        )

    def _encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode the words as one text to amortize call overhead, then split the token ids by word offset."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        byte_offsets = (
            np.searchsorted(token_starts, word_starts).astype(np.int32)
            * self.id_type.itemsize
        )
        buffers = map(
            pa.py_buffer, (byte_offsets, np.array(encoding.ids, self.id_type))
        )
        return pa.BinaryArray.from_buffers(pa.binary(), len(words), [None, *buffers])
