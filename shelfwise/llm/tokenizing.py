"""Tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

import json
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwise.llm.batches import to_list_array, get_bytes_and_offsets

PIECE_CACHE_SIZE = 100_000
# An optional space, then Latin, Greek or Cyrillic letters. The pre-tokenizer never splits these.
PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{0530}-\x{10FFFF}]+$"
# Lead bytes of UTF-8 sequences that may encode whitespace.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across the splits.
    Texts are therefore split at boundaries that regex guarantees, and each piece's ids are cached.
    Texts containing an added token, and all texts for other tokenizer types, are encoded unsplit.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        # The model's internal cache outlives it and would leak megabytes of worker memory per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits_plainly = _splits_plainly(self._tokenizer)
        self._alphabet = _byte_alphabet()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.LargeStringArray, eos_id: int) -> pa.ListArray:
        """Return each text's token ids with ``eos_id`` appended."""
        data, offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_plainly:
            is_split[:-1] = _find_safe_splits(data, offsets)
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_split[offsets[row] : offsets[row + 1]] = False
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()

        packed, piece_offsets = get_bytes_and_offsets(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        id_offsets = piece_offsets[np.searchsorted(split_offsets, offsets)] // 4
        ids = np.insert(packed.view(np.int32), id_offsets[1:], eos_id)
        return to_list_array(ids, np.diff(id_offsets) + 1)

    def _packed_ids(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as 32-bit integers packed into one binary value."""
        pieces = unique_pieces.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        texts = unique_pieces.take(pa.array(cache_misses, pa.int64())).cast(
            pa.large_string()
        )
        plain_mask = (
            np.asarray(pc.match_substring_regex(texts, PLAIN_WORD_PATTERN))
            & self._splits_plainly
        )
        # Fast path: passing a plain word directly to the model takes a third of the time.
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        for index, is_plain in zip(cache_misses, plain_mask.tolist(), strict=True):
            piece = pieces[index]
            if is_plain:
                ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(piece, None, self._alphabet)[0]
                    )
                ]
            else:
                ids = encode([piece.decode()], add_special_tokens=False)[0].ids
            packed[index] = array("i", ids).tobytes()
        if len(self._known) < PIECE_CACHE_SIZE:
            self._known.update(
                (pieces[i], packed[i]) for i in cache_misses if len(pieces[i]) <= 32
            )
        return pa.array(packed, pa.large_binary())


def _splits_plainly(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies the standard byte-level regex to unmodified text."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        expected_config.items()
        <= json.loads(tokenizer.pre_tokenizer.__getstate__()).items()
    )


def _byte_alphabet() -> str:
    """Build the byte-to-Unicode table: printable bytes are unchanged, the rest start at U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(replacements)) for byte in range(0x100)
    )


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex splits in any context.

    It splits before the last whitespace preceding a visible character, also after that whitespace
    unless it is a space, and between an ASCII letter and a following ASCII non-letter.
    """
    is_visible = data > 0x20
    # Prevent lookahead from the end of one text into the start of the next.
    is_visible[offsets[offsets < len(data)]] = False
    for lead_byte in UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_letter = (data | 0x20) - ord("a") < 26
    line_start = (data[:-1] == 0x0A) & is_visible[1:]
    is_split = np.zeros(len(data), bool)
    is_split[:-1] = line_start | (data[:-1] == 0x20) & is_visible[1:]
    is_split[1:] |= line_start | is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_split
