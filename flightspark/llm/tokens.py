"""Tokenize text with the `tokenizers` library, caching the result for each distinct pre-token.

A *pre-token* here is the text between two boundaries that no token can span: the start of a whitespace run,
or common punctuation after an ASCII letter or digit. A text's token IDs are the concatenated IDs of its pre-tokens.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flightspark.llm.tasks import MEGABYTE
from flightspark.llm.texts import WHITESPACE, concat_text_bytes

FOLDER_VARIABLE = "TOKENIZER_DIR"
SLICE_BYTES = 3 * MEGABYTE
MEMORY_IDS = 3_000_000

_PUNCTUATION = b'.,;:!?)"#$%&*'
# Latin, Greek and Cyrillic letters, none of which is a combining character.
_LETTERS = [chr(code) for code in range(0x500) if chr(code).isalpha()]
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Non-ASCII code points that count as whitespace in any Unicode version.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_PROBE = 'It\'s 12345, or (so) they\tsaid.\n\n  Of theEnd  "Été"!\r\n x  y;\n'


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: $TOKENIZER_DIR). Executors must be able to read it."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


class PreTokenEncoder:
    """Encodes individual pre-tokens with a tokenizer file, without truncation, padding or added special tokens.

    The library spends most of its time on normalization and pre-tokenization. For a plain word, those steps only
    remap each letter and the leading space, so the mapping is precomputed and plain words go directly to the model.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        letter_map = {
            letter: pieces[0]
            for letter in _LETTERS
            if len(pieces := self._split(letter)) == 1
        }
        self._spelling = str.maketrans(
            {**letter_map, " ": "".join(self._split(" a"))[:-1]}
        )
        self._is_plain = re.compile(f" ?[{''.join(letter_map)}]+").fullmatch

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = (
            _PROBE
            + "".join(letter_map)
            + "".join(f" {token.content} z" for token in added_tokens)
        )
        piecewise_ids = [
            token_id
            for piece in pre_tokens(pa.array([probe]))[0].to_pylist()
            for token_id in self.ids(piece)
        ]
        if piecewise_ids != self._tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(
                f"the tokens of {path} depend on text beyond one word, or it splits plain words"
            )

    def ids(self, pre_token: str) -> list[int]:
        """Return the token IDs for one pre-token."""
        if self._is_plain(pre_token):
            return [
                token.id
                for token in self._tokenize(pre_token.translate(self._spelling))
            ]
        return self._tokenizer.encode(pre_token, add_special_tokens=False).ids

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> PreTokenEncoder:
    """Load a tokenizer file. Raise ValueError if per-pre-token and whole-text encoding disagree on a probe string."""
    return PreTokenEncoder(path)


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` losslessly into pre-tokens. Return the flattened pre-tokens and each text's bounds within them."""
    content, bounds = concat_text_bytes(texts)
    is_space, is_punct, is_alnum = (
        _byte_membership_mask(content, chars)
        for chars in (WHITESPACE, _PUNCTUATION, _ALPHANUMERIC)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_punct[1:] & is_alnum[:-1]

    padded = np.frombuffer(bytes(3) + content, np.uint8)
    after_non_ascii = np.flatnonzero(is_boundary & (padded[2:] >= 0x80))
    prev_bytes = padded[after_non_ascii[:, None] + np.arange(3)] @ np.array(
        [1 << 16, 1 << 8, 1]
    )
    utf8_spaces = [int.from_bytes(chr(code).encode()) for code in _WIDE_SPACES]
    is_boundary[
        after_non_ascii[
            np.isin(prev_bytes, utf8_spaces) | np.isin(prev_bytes & 0xFFFF, utf8_spaces)
        ]
    ] = False

    # Split a single newline from the word that follows it.
    is_boundary[1:-1] |= is_boundary[:-2] & (padded[3:-1] == ord("\n")) & is_alnum[1:]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return pieces, np.searchsorted(offsets, bounds)


class Encoder:
    """Per-task text encoder with a pre-token cache that is cleared once it exceeds `MEMORY_IDS` token IDs."""

    def __init__(self, path: str, end_id: int):
        self._tokenizer = load_tokenizer(path)
        self._end_id = end_id
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token IDs of `texts`, with `end_id` after each text, and each text's bounds."""
        if len(self._ids) > MEMORY_IDS:
            self._forget()
        pieces, bounds = pre_tokens(texts)
        dict_array = pieces.dictionary_encode()
        get_slot = self._numbers.get
        slots = np.array(
            [
                get_slot(piece) or self._learn(piece)
                for piece in dict_array.dictionary.to_numpy(False)
            ],
            np.int64,
        )
        cached_ids = pa.LargeListArray.from_arrays(
            np.array(self._ends), np.array(self._ids)
        )
        token_ids = cached_ids.take(slots - 1).take(dict_array.indices)
        bounds = token_ids.offsets.to_numpy()[bounds]
        return np.insert(
            token_ids.values.to_numpy(), bounds[1:], self._end_id
        ), bounds + np.arange(len(bounds))

    def _learn(self, pre_token: str) -> int:
        self._ids.fromlist(self._tokenizer.ids(pre_token))
        slot = self._numbers[pre_token] = len(self._ends)
        self._ends.append(len(self._ids))
        return slot

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])


def _byte_membership_mask(content: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(code in members for code in range(256))), bool
    )
