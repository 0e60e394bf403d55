"""Batch text encoding with a ``tokenizers`` file, tokenizing each distinct word only once."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tradelake.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_text_bytes,
)

WORDS_PER_CALL = 256

# Bit flags for byte classes. In UTF-8, non-ASCII whitespace starts with one of four lead bytes.
SPACE, ALPHANUMERIC, VISIBLE, PAUSE = 1, 2, 4, 8
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
BYTE_CLASSES = bytes(
    SPACE * (byte == 0x20)
    | ALPHANUMERIC * bytes([byte]).isalnum()
    | VISIBLE * (byte > 0x20 and byte not in UNICODE_SPACE_LEAD_BYTES)
    | PAUSE * (byte in b".,;:!?\n")
    for byte in range(256)
)


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are a space before a visible character, and a newline or one of ``.,;:!?`` after an ASCII letter or digit.
    """
    classes = np.frombuffer(data.translate(BYTE_CLASSES), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (classes[:-1] & SPACE > 0) & (classes[1:] & VISIBLE > 0)
    is_split[1:-1] |= (classes[:-1] & ALPHANUMERIC > 0) & (classes[1:] & PAUSE > 0)
    return is_split


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or not token.content.isascii()
            for token in added_tokens
        )
        and not any(
            " " in token.content
            or _find_safe_split_points(token.content.encode()).any()
            for token in added_tokens
        )
    )


class TextEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE encodes words independently, so they are deduplicated before encoding.
    Other tokenizers receive the full texts. As in the library, a special token that appears in a text is
    encoded as that token's id unless ``special_tokens_as_text`` is set.
    """

    def __init__(self, path: str, special_tokens_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_tokens_as_text = special_tokens_as_text
        self._by_word = _encodes_words_independently(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Nulls are treated as empty strings."""
        data, offsets = flatten_text_bytes(texts)
        if not self._by_word:
            return self._ask_library(data, offsets)
        is_split = _find_safe_split_points(data.tobytes())
        # A trailing space is not a safe split point, regardless of how the next text starts.
        is_split[offsets - 1] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        word_offsets = np.searchsorted(split_points, offsets)
        del is_split, split_points
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, concatenating them wherever the pre-tokenizer will split them again."""
        data, offsets = flatten_text_bytes(words)
        is_batch_start = ~_find_safe_split_points(data.tobytes())[offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        is_batch_start[:-1] |= np.diff(offsets) == 1
        token_ids, _ = self._ask_library(data, offsets[is_batch_start])
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _ask_library(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Set this flag on every call because it is lost when the tokenizer is pickled for a task.
        self._tokenizer.encode_special_tokens = self._special_tokens_as_text
        texts = (text.as_py().decode() for text in to_binary_array(data, offsets))
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *token_ids]), lengths_to_offsets(
            [len(ids) for ids in token_ids]
        )
