"""Public subword tokenizers with a common interface for encoding Arrow columns.

A small set of words makes up most of a corpus, so texts are split at boundaries that no token can cross, and only
words missing from the worker's cache are encoded. This yields the same token ids as encoding the full text, at a
fraction of the cost. Texts are not split for tokenizers whose tokens can span words.
"""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gaugebook.llm.arrays import to_list_array, flatten_utf8, lengths_to_offsets
from gaugebook.llm.word_memory import WordTokenCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_PROBE_TEXT = "It's a  Trial,\n1 23 é é.\nEnd "

# Pre-tokenization pattern for the common case: Latin letters, sentence punctuation and single newlines.
_PLAIN_TEXT_PATTERN = re.compile(r" ?(?:[a-zA-ZÀ-ÖØ-öø-ÿ]+|[.,:;!?]+)|\n(?!\s)")
_PLAIN_PROBE_TEXT = "Plain words, Étés ?! and.\nÜber:straße"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, filename)


class BroadcastableTokenizer(ABC):
    """A tokenizer that is serialized with its file contents, so executors do not need the file.

    Broadcast it so that each Python worker builds it once and reuses its word cache across tasks.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    @property
    @abstractmethod
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

    @abstractmethod
    def encode_one(self, text: str) -> list[int]:
        """Encode a text as token ids without adding special tokens."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a column as ``encode_one`` would, treating nulls as empty strings."""
        data, text_offsets = flatten_utf8(texts)
        is_boundary = (
            self._cuts(data)
            if self._keeps_words_apart
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        token_ids, token_counts = self._memory.ids_of(data, word_offsets)
        return to_list_array(
            token_ids,
            np.diff(
                lengths_to_offsets(token_counts)[
                    np.searchsorted(word_offsets, text_offsets)
                ]
            ),
        )

    def spell(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to its concatenated bytes."""
        return pc.binary_join(
            to_list_array(
                self.spellings.take(token_ids.flatten()),
                token_ids.value_lengths().to_numpy(),
            ),
            b"",
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 byte offsets to split at: spaces known to follow a non-whitespace character."""
        follows_non_whitespace = np.append(False, _is_visible_ascii(data))
        # These lead bytes cover U+00C0 to U+07FF, a range with no whitespace characters.
        follows_non_whitespace[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        return follows_non_whitespace & np.append(data == ord(" "), False)

    @cached_property
    def _memory(self) -> WordTokenCache:
        return WordTokenCache(self.encode_one)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether splitting is safe: no token crosses a boundary, and splitting does not change a probe text's ids."""
        if self._cuts(flatten_utf8(self.spellings, terminator=b"\0\0")[0]).any():
            return False
        probe_bytes = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        words = [
            word.tobytes().decode()
            for word in np.split(probe_bytes, np.flatnonzero(self._cuts(probe_bytes)))
        ]
        return sum(map(self.encode_one, words), []) == self.encode_one(_PROBE_TEXT)


class ByteLevelTokenizer(BroadcastableTokenizer):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Args:
        plain_specials: Encode special token strings in the input as ordinary text instead of as special tokens.
    """

    def __init__(self, path: str | Path, plain_specials: bool = True):
        super().__init__(path)
        self._plain_specials = plain_specials

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        # The vocabulary stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
        alphabet = sorted(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
        unprintable = sorted(set(range(256)) - set(alphabet))
        byte_decoder = dict(zip(alphabet[-len(unprintable) :], unprintable))
        tokens = map(self._engine.id_to_token, range(self._engine.get_vocab_size()))
        return pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode_one(self, text: str) -> list[int]:
        """Encode a text. Plain text skips the library's normalizer and pre-tokenizer, which cost 3x as much as BPE merging."""
        pre_tokens = _PLAIN_TEXT_PATTERN.findall(text)
        if "".join(pre_tokens) == text and self._merge_runs:
            return self._merge_runs(pre_tokens)
        return self._engine.encode(text, add_special_tokens=False).ids

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Also split between a lowercase letter and a period or comma, and after a newline between visible characters."""
        is_boundary = super()._cuts(data)
        if self._merge_runs:
            is_letter = (data >= ord("a")) & (data <= ord("z"))
            is_visible = _is_visible_ascii(data)
            is_boundary[1:-1] |= is_letter[:-1] & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[2:-1] |= (
                is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
            )
        return is_boundary

    @cached_property
    def _merge_runs(self) -> Callable[[list[str]], list[int]] | None:
        """The fast-path encoder for plain-text pre-tokens, or None if the tokenizer splits plain text differently."""
        normalizer = self._engine.normalizer
        pre_tokenizer = self._engine.pre_tokenizer
        tokenize = self._engine.model.tokenize

        def preprocess_char(char: str) -> str:
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(char) if normalizer else char
            )
            return "".join(part for part, _ in parts)

        def encode_pre_tokens(pre_tokens: list[str]) -> list[int]:
            return [
                token.id
                for pre_token in pre_tokens
                for token in tokenize(pre_token.translate(translation_table))
            ]

        translation_table = [preprocess_char(chr(code)) for code in range(256)]
        added_tokens = [
            token.content for token in self._engine.get_added_tokens_decoder().values()
        ]
        if any(
            "".join(_PLAIN_TEXT_PATTERN.findall(token)) == token.rstrip(" ")
            for token in added_tokens
        ):
            return None
        expected_ids = self._engine.encode(
            _PLAIN_PROBE_TEXT, add_special_tokens=False
        ).ids
        return (
            encode_pre_tokens
            if encode_pre_tokens(_PLAIN_TEXT_PATTERN.findall(_PLAIN_PROBE_TEXT))
            == expected_ids
            else None
        )

    @cached_property
    def _engine(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer


class SentencePieceTokenizer(BroadcastableTokenizer):
    """A SentencePiece tokenizer. Its dummy prefix replaces the text's leading space, if there is one."""

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._engine.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._engine.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(list(map(id_to_bytes, range(self._engine.get_piece_size()))))

    def encode_one(self, text: str) -> list[int]:
        return (
            [self._engine.piece_to_id("▁")]
            if text == " "
            else self._engine.encode(text.removeprefix(" "))
        )

    @cached_property
    def _engine(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data <= ord("~"))
