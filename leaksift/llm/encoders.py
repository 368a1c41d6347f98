"""A common interface for pretrained tokenizers: ``tokenizers`` for .json files, ``sentencepiece`` for .model files.

A tokenizer is *local* if it uses plain byte-pair encoding (BPE), round-trips its input byte for byte, and its
preprocessing depends only on nearby characters. Token offsets can then be derived from token ids, and long
texts can be encoded in chunks. Locality is always determined from the tokenizer file, never assumed.
"""

import json
import os
import string
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property, partial
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, make_valid_utf8, replace
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 2, 24, 35
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5
# Append these bytes to a serialised model to disable its dummy prefix (the leading space it adds).
_DISABLE_DUMMY_PREFIX = bytes([_NORMALIZER << 3 | 2, 2, _ADDS_SPACE << 3, 0])

# The byte-level pre-tokenizer regex looks at no more than five characters on either side of a boundary.
_SPLIT_CONTEXT_BYTES = 24
# Regardless of context, it splits between a character from the first set and one from the second.
_ALWAYS_SPLIT = (
    (string.ascii_letters + string.digits + string.punctuation, " \t\r\n"),
    (string.ascii_letters + string.digits, string.punctuation),
)
_WORDS_PER_CALL, _WORDS_REMEMBERED = 32, 350_000
_TOKENIZER_CACHE_SIZE = 8


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialised with Spark tasks, so only the driver needs the tokenizer file.

    ``spellings`` maps each token id to its bytes, or is None if the tokenizer is not local. ``prefix`` is the
    string the model prepends to non-empty text; :meth:`encode` expects its input to include it already.
    """

    open_library: Callable[[], Callable[[str], np.ndarray]]
    spellings: pa.BinaryArray | None = None
    prefix: str = ""
    marks_spaces: bool = False

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @property
    def is_local(self) -> bool:
        return self.spellings is not None

    @cached_property
    def n_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.spellings).to_numpy()

    @property
    def id_type(self) -> np.dtype:
        """The little-endian dtype for token ids: uint16 if the vocabulary fits, otherwise uint32."""
        return np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4")

    @property
    def reach(self) -> int:
        """The context margin in bytes. A split can affect a token covering a byte this far away only through merges."""
        return 2 * int(self.n_bytes.max()) + _SPLIT_CONTEXT_BYTES

    def normalised(self, text: Column) -> Column:
        """Normalise text to match how the tokenizer interprets it. Invalid UTF-8 is replaced with U+FFFD."""
        valid_text = make_valid_utf8(text)
        return (
            replace(valid_text, lit(_SPACE_MARK), lit(" "))
            if self.marks_spaces
            else valid_text
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null, :meth:`normalised` texts as token ids, without BOS or EOS tokens."""
        return CachingWordEncoder([self]).encode(texts)[0]

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode words, batching those that cannot affect each other to amortise the tokenizer's per-call overhead."""
        data, offsets, is_boundary = _find_word_boundaries(words, self._may_cut)
        is_batch_start = ~is_boundary[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        )
        ids = self._encode_each(_split_at_offsets(data, offsets[is_batch_start])).values
        token_offsets = np.cumsum(np.append(0, self.n_bytes[ids.to_numpy()]))
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets).astype(np.int32), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._library, texts.to_pylist()), pa.list_(pa.int32()))

    @cached_property
    def _library(self) -> Callable[[str], np.ndarray]:
        return self.open_library()

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """A lookup table of byte pairs that can be split without changing any token. Excludes pairs found in a token."""
        can_split = np.zeros((256, 256), bool)
        if self.is_local:
            for left_chars, right_chars in _ALWAYS_SPLIT:
                can_split[
                    np.ix_(list(left_chars.encode()), list(right_chars.encode()))
                ] = True
            vocab_bytes = np.frombuffer(
                b"\0".join(self.spellings.to_pylist()), np.uint8
            )
            can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split


class CachingWordEncoder:
    """Encodes a task's texts with one or more tokenizers, caching the token ids of each distinct word.

    Texts are split into words only where it is safe for every tokenizer. The cache keeps the first words seen,
    which include all the frequent ones.
    """

    def __init__(self, encoders: Sequence[Encoder]):
        self._encoders = encoders
        self._may_cut = np.logical_and.reduce(
            [encoder._may_cut for encoder in encoders]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in encoders]

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the :meth:`Encoder.encode` result for each tokenizer."""
        texts = texts.cast(pa.large_string())
        if not self._may_cut.any():
            return [encoder._encode_each(texts) for encoder in self._encoders]
        data, offsets, is_boundary = _find_word_boundaries(texts, self._may_cut)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._recalled(_split_at_offsets(data, boundaries))
        first_word_indices = np.searchsorted(boundaries, offsets)
        # Otherwise Arrow holds on to about 100 MB of hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return [
            pa.ListArray.from_arrays(ids.offsets.take(first_word_indices), ids.values)
            for ids in encoded
        ]

    def _recalled(self, words: pa.LargeStringArray) -> list[pa.ListArray]:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = (
            encoder._encode_words(dict_encoded.dictionary[n_cached:])
            for encoder in self._encoders
        )
        id_lists = list(map(pa.concat_arrays, zip(self._ids, new_ids)))
        self._words, *self._ids = (
            values[:_WORDS_REMEMBERED]
            for values in (dict_encoded.dictionary, *id_lists)
        )
        return [ids.take(dict_encoded.indices[n_cached:]) for ids in id_lists]


def load_encoder(path: str, plain_specials: bool = False) -> Encoder:
    """Load a tokenizer file, with truncation and padding disabled.

    Special token strings in the input get the library's default handling, unless ``plain_specials`` is set
    to encode them as ordinary text. SentencePiece always treats them as ordinary text.
    """
    if Path(path).suffix == ".json":
        return _encoder_from_json(Path(path).read_text("utf-8"), plain_specials)
    if Path(path).suffix == ".model":
        return _encoder_from_sentencepiece(Path(path).read_bytes())
    raise ValueError(f"{path} is neither a .json nor a .model tokenizer")


def _find_word_boundaries(
    texts: pa.LargeStringArray, can_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' byte buffer, their offsets into it, and a mask of valid word boundaries."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    return data, offsets - offsets[0], is_boundary


def _split_at_offsets(data: np.ndarray, edges: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )


def _get_cached_tokenizer(
    opener: Callable, *arguments: object
) -> Callable[[str], np.ndarray]:
    """Return the tokenizer for ``arguments`` from the worker's LRU cache, loading it on a cache miss.

    ``tokenizers`` leaks several megabytes per instance that has encoded text, so loading one per task would make
    worker memory grow with the corpus. The cache lives in a separate module because each task gets its own copy
    of this module's globals.
    """
    cache_module = sys.modules.setdefault(
        "_leaksift_tokenizers", ModuleType("_leaksift_tokenizers")
    )
    cache = vars(cache_module).setdefault("kept", {})
    cache[arguments] = tokenizer = cache.pop(arguments, None) or opener(*arguments)
    if len(cache) > _TOKENIZER_CACHE_SIZE:
        del cache[next(iter(cache))]
    return tokenizer


def _encoder_from_json(definition: str, plain_specials: bool) -> Encoder:
    load_tokenizer = partial(
        _get_cached_tokenizer, _load_json_tokenizer, definition, plain_specials
    )
    return Encoder(load_tokenizer, _byte_level_vocabulary(json.loads(definition)))


def _load_json_tokenizer(
    definition: str, plain_specials: bool
) -> Callable[[str], np.ndarray]:
    # Spark allocates one core to this task, so disable parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


def _byte_level_vocabulary(definition: dict) -> pa.BinaryArray | None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    code_to_byte = dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))
    is_local = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(chr(code) in model["vocab"] for code in code_to_byte)
    )
    if not is_local:
        return None
    token_bytes = {
        token_id: token.translate(code_to_byte).encode("latin-1", "replace")
        for token, token_id in model["vocab"].items()
    }
    token_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    return pa.array(
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)],
        pa.binary(),
    )


def _encoder_from_sentencepiece(model: bytes) -> Encoder:
    model_fields = list(_iter_protobuf_fields(model))
    piece_types = {
        dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE)
        for field_no, value in model_fields
        if field_no == _PIECES
    }
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(model_fields).get(field_no, b"")))
        for field_no in (_TRAINER, _NORMALIZER)
    )
    is_local = (
        trainer.get(_MODEL_TYPE) == _BPE
        and trainer.get(_BYTE_FALLBACK)
        and normalizer.get(_MARKS_SPACES, True)
        and not trainer.get(_SPACE_AS_SUFFIX)
        and not normalizer.get(_CHARACTER_MAP)
        and not normalizer.get(_SQUEEZES_SPACES, True)
        and not piece_types & {_USER_DEFINED, _UNUSED}
    )
    if not is_local:
        return Encoder(
            partial(_get_cached_tokenizer, _load_sentencepiece_tokenizer, model)
        )
    processor = SentencePieceProcessor(model_proto=model)
    token_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(processor.vocab_size())))
        )
    ]
    prefix = " " if normalizer.get(_ADDS_SPACE, True) else ""
    load_tokenizer = partial(
        _get_cached_tokenizer,
        _load_sentencepiece_tokenizer,
        model + _DISABLE_DUMMY_PREFIX,
    )
    return Encoder(
        load_tokenizer, pa.array(token_bytes, pa.binary()), prefix, marks_spaces=True
    )


def _load_sentencepiece_tokenizer(model: bytes) -> Callable[[str], np.ndarray]:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda text: np.array(processor.encode(text), np.int32)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        byte, position = message[position], position + 1
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while position < len(message):
        field_no, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_no, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_no, message[position - size : position]
