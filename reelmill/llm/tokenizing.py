"""Batch tokenization within a task, using a tokenizer definition from the tokenizers library."""

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmill.llm.arrays import offsets
from reelmill.llm.frames import as_bytes
from reelmill.llm.vbyte import from_binary_array, to_binary_array

# Preprocessing used by tokenizers with end-of-word markers: lowercase, then split into words, digits and punctuation.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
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

# With these settings, a token never spans a space or the boundary from a letter to one of these punctuation marks.
PUNCTUATION_BYTES = b'.,;:!?*#$%&)"'
OTHER, LETTER, MARK, SPACE = range(4)
BYTE_KINDS = bytes(
    (
        SPACE
        if byte == ord(" ")
        else (
            MARK
            if byte in PUNCTUATION_BYTES
            else LETTER if bytes([byte]).isalpha() else OTHER
        )
    )
    for byte in range(256)
)

# Above this size, the newer half of the cache is evicted, because frequent segments tend to be cached early.
MAX_CACHE_BYTES = 2**24


def supports_word_caching(tokenizer_json: str) -> bool:
    """Return whether the tokenizer's config guarantees that a text segment gets the same ids in any context."""
    config = json.loads(tokenizer_json)
    added_tokens = config.get("added_tokens") or []
    return (
        (config.get("normalizer") or {}).get("normalizers") == WORD_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token["normalized"] or token["single_word"] or token["content"].isalpha()
            for token in added_tokens
        )
        and not any(
            set(token["content"].encode()) & set(PUNCTUATION_BYTES + b" \n")
            for token in added_tokens
        )
    )


class TextEncoder:
    """Encodes whole texts without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str, id_type: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = np.dtype(id_type)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        return self._flatten([self._ids(text) for text in texts])

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _flatten(self, id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(chain.from_iterable(id_lists), self.id_type), offsets(
            list(map(len, id_lists))
        )


class CachingWordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by caching the ids of each distinct segment."""

    def __init__(self, tokenizer_json: str, id_type: str):
        super().__init__(tokenizer_json, id_type)
        self.tokenize_word = self.tokenizer.model.tokenize
        self.known_pieces = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b" ".join([b"", *texts, b""]).replace(b"\n", b" ")
        byte_kinds = np.frombuffer(data.translate(BYTE_KINDS), np.uint8)
        is_segment_start = byte_kinds == SPACE
        is_segment_start[1:] |= (byte_kinds[1:] == MARK) & (byte_kinds[:-1] == LETTER)
        segment_offsets = np.flatnonzero(is_segment_start)
        segments = to_binary_array(
            np.frombuffer(data, np.uint8), segment_offsets
        ).dictionary_encode()

        id_bytes, id_offsets = from_binary_array(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        first_segments = np.searchsorted(
            segment_offsets, offsets([len(text) + 1 for text in texts])
        )
        return (
            id_bytes.view(self.id_type),
            id_offsets[first_segments] // self.id_type.itemsize,
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return packed ids for distinct segments, caching misses. Arrow arrays use a fifth of a dict's memory."""
        if self.known_pieces.nbytes + self.known_ids.nbytes > MAX_CACHE_BYTES:
            half = len(self.known_pieces) // 2
            self.known_pieces, self.known_ids = (
                self.known_pieces[:half],
                self.known_ids[:half],
            )
        input_idx = pc.index_in(self.known_pieces, segments)
        rows = np.full(len(segments), -1)
        rows[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = segments.filter(rows < 0)
        rows[rows < 0] = len(self.known_pieces) + np.arange(len(misses))
        self.known_pieces = pa.concat_arrays([self.known_pieces, misses])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, to_binary_array(*super().encode(as_bytes(misses)))]
        )
        # Arrow's pool would otherwise retain the replaced arrays' memory, even though later arrays never fit in it.
        pa.default_memory_pool().release_unused()
        return self.known_ids.take(rows)

    def _ids(self, text: bytes) -> list[int]:
        word = text.lstrip()
        if word.isalpha():
            return [token.id for token in self.tokenize_word(word.lower().decode())]
        return super()._ids(word)
