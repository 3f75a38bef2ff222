"""Token ids from a ``tokenizers`` vocabulary file."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from affinity.llm.batches import (
    lengths_to_offsets,
    from_utf8_buffers,
    concat_ranges,
    slice_texts_by_bytes,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

MAX_REMEMBERED_WORDS = 1_000_000
BYTES_PER_CALL = 2**17

_SPACE = ord(" ")
# The bytes with which the white space characters beyond ASCII begin in UTF-8.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
# Latin, Greek and Cyrillic letters, on which all versions of Unicode agree.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ſα-ωА-я]+$"


def read_tokenizer(path: str | None = None) -> str:
    """The contents of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    They travel with the tasks, so only the machine that submits the job needs the file.
    """
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens.

    A plain byte-level BPE never merges across the space before a word or the punctuation after it. Texts are then cut
    there, a word that recurs is encoded only once, and a word of just letters goes straight to the tokenizer's model.
    Any other tokenizer is handed whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._is_plain = _is_plain_byte_level(settings)
        self._added_bytes = "".join(
            token["content"] for token in settings["added_tokens"]
        ).encode()
        self._added_starts = [
            token["content"].encode()[0] for token in settings["added_tokens"]
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes > 32 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        data, text_bounds = to_utf8_buffers(texts)
        cuts = (
            np.sort(np.concatenate([text_bounds, self._word_bounds(data)]))
            if self._is_plain
            else text_bounds
        )

        known = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, from_utf8_buffers(data, cuts)]
        ).dictionary_encode()
        self._words, words = encoded.dictionary, encoded.indices.to_numpy()[known:]
        self._learn(self._words[known:])
        lengths = self._lengths[words]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[words], lengths)
        ]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(cuts, text_bounds)]
        )

    def _word_bounds(self, data: np.ndarray) -> np.ndarray:
        starts_word = _byte_mask(
            {*range(_SPACE + 1, 256)} - {*_WIDE_SPACE_LEADS, *self._added_starts}
        )
        ends_word = _byte_mask(
            {*string.punctuation.encode(), ord("\n")} - {*self._added_bytes}
        )
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        marks = np.flatnonzero(ends_word[data[1:]])
        after_letter = _byte_mask({*string.ascii_letters.encode()})[data[marks]]
        return np.concatenate(
            [spaces[starts_word[data[spaces + 1]]], marks[after_letter] + 1]
        )

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for run in slice_texts_by_bytes(words, BYTES_PER_CALL):
            lists = list(self._encode_each(words[run]))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            lengths.append(np.fromiter(map(len, lists), np.int64))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)

    def _encode_each(self, words: pa.Array) -> Iterator[list[int]]:
        is_single = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._is_plain
        )
        others = iter(
            self._tokenizer.encode_batch_fast(
                words.filter(~is_single).to_pylist(), add_special_tokens=False
            )
        )
        data, bounds = to_utf8_buffers(words)
        spelled = _byte_alphabet()[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        for single, (start, end) in zip(is_single.tolist(), pairwise(bounds.tolist())):
            yield (
                [token.id for token in tokenize(spelled[start:end])]
                if single
                else next(others).ids
            )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    awkward_tokens = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in text
        or text.isalpha()
        for token in settings["added_tokens"]
        for text in [token["content"]]
    )
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(awkward_tokens)
    )


def _byte_mask(values: set[int]) -> np.ndarray:
    """For each byte, whether it is among the values."""
    return np.isin(np.arange(256), list(values))


def _byte_alphabet() -> np.ndarray:
    """The character by which byte-level vocabularies spell each byte: itself if visible, else the next from U+0100."""
    is_visible = _byte_mask({*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD})
    return np.where(is_visible, np.arange(256), 255 + np.cumsum(~is_visible)).astype(
        "<u2"
    )
