"""A common tokenizer interface: SentencePiece for ``.model`` files, tokenizers for ``.json``.

No BOS, EOS or padding tokens are added and nothing is truncated. Special-token strings in the
input text follow each library's default behaviour.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

# The pipeline of a tokenizer that drops whitespace, lower-cases and splits off punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&()*+,./:;?-'
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())


class Tokens(NamedTuple):
    """A text's token ids and the start and end offsets of each token, in code points."""

    ids: list[int]
    spans: list[tuple[int, int]]


class SentencePieceEncoder:
    """An encoder backed by a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def ids(self, text: str) -> list[int]:
        """Encode the text as token ids."""
        return self._model.encode(text)

    def tokens(self, text: str) -> Tokens:
        """Encode the text as token ids with offsets."""
        encoded = self._model.encode_as_offset_mapping(text)
        return Tokens(encoded["ids"], encoded["offsets"])

    def separates(self, before: str, after: str) -> bool:
        """Return whether no token can span these two characters because no piece contains the pair.

        Runs of unknown characters can merge into one token, so one of the two must be known.
        """
        pair = (before + after).replace(" ", "▁")
        is_known = any(
            self._model.unk_id() not in self.ids(char) for char in (before, after)
        )
        return is_known and pair not in self._adjacent

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return _encode_and_pack(self.ids, texts)

    @cached_property
    def _adjacent(self) -> set[str]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}


class WordEncoder:
    """An encoder backed by the tokenizers library that pre-tokenizes into words before merging."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize

    def ids(self, text: str) -> list[int]:
        """Encode the text as token ids."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def tokens(self, text: str) -> Tokens:
        """Encode the text as token ids with offsets."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(encoded.ids, encoded.offsets)

    def separates(self, before: str, after: str) -> bool:
        """Return whether no token can span these two characters because whitespace ends a word."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or before.isspace() or not after.isspace():
            return False
        return any(
            end == 1
            for _, (_, end) in pre_tokenizer.pre_tokenize_str(before + after + before)
        )

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, encoding each distinct word only once if safe."""
        if not self._treats_words_alone:
            return _encode_and_pack(self.ids, texts)
        words = pc.ascii_split_whitespace(texts)
        ids = _map_distinct(self._packed_words, words.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), _EMPTY_BINARY
        )

    def _packed_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing the letters of plain Latin words directly to the subword model.

        This skips normalising and pre-tokenizing, which dominate runtime but are predictable here.
        """
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        remainder = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        return pc.binary_join_element_wise(
            _map_distinct(partial(_encode_and_pack, self._merged), letters),
            _map_distinct(partial(_encode_and_pack, self.ids), remainder),
            _EMPTY_BINARY,
        )

    def _merged(self, letters: str) -> list[int]:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [token.id for token in self._merge(letters)]

    @cached_property
    def _treats_words_alone(self) -> bool:
        """Whether the tokenizer has exactly the pipeline that ``_packed_words`` assumes."""
        normalizer, pre_tokenizer = (
            {} if step is None else json.loads(step.__getstate__())
            for step in (self._tokenizer.normalizer, self._tokenizer.pre_tokenizer)
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+>", token.content) for token in added_tokens)
        )


Encoder = SentencePieceEncoder | WordEncoder


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, shipped to the executors with the tasks."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | os.PathLike) -> TokenizerFile:
        """Read a ``.model`` or ``.json`` file on the machine that submits the job."""
        path = Path(path)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> Encoder:
        """Build the encoder."""
        return (
            SentencePieceEncoder(self.content)
            if self.suffix == ".model"
            else WordEncoder(self.content)
        )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_and_pack(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.Array:
    return pa.array(
        [pack_ids(encode(text)) for text in texts.to_numpy(False)], pa.large_binary()
    )


def _map_distinct(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Compute ``func(values)``, evaluating each distinct value only once."""
    dict_encoded = values.dictionary_encode()
    return func(dict_encoded.dictionary).take(dict_encoded.indices)
