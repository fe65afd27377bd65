"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wattledger.llm.documents import empty_if_null
from wattledger.llm.tasks import map_batches

ID_BYTES = 4

_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 40
# Case and punctuation variants are cheap to derive, so cache only the earliest (most common) ones.
_VARIANT_CACHE_LIMIT = 150_000
# UTF-8 Latin-1 letters (unchanged by Unicode normalisation) and an optional punctuation mark.
_PLAIN_WORD_PATTERN = re.compile(
    rb"((?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++)([.,;:!?]?)"
)
_PROBE_TEXT = (
    "It's  TWO\twords,\n\n3 4 é\r\n\x0b\x0c. ' s Déjà. Tokenizers! xqzvk ".encode()
)


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Encode each ``text``, append ``eos_id``, and split into chunks of at most ``max_length`` ids.

    Each chunk has a ``doc_id``, a zero-based index ``piece``, its token ``start`` and ``length`` in
    the document, and its ``ids`` packed as little-endian unsigned 32-bit integers. Only documents
    longer than ``max_length`` are split. A null or empty text produces only ``eos_id``.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver.
    """
    if max_length < 1:
        raise ValueError("a sequence holds at least one token")
    rows = docs.select("doc_id", empty_if_null("text").alias("text"))
    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    # Python workers reuse broadcast values, so the encoder's word cache persists across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_file)
    )
    packed_eos = _pack([eos_id])
    chunk_bytes = max_length * ID_BYTES

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = broadcast_encoder.value.encode
        for batch in batches:
            row_indices, chunk_indices, chunks = [], [], []
            for row_index, text in enumerate(batch["text"].cast("binary").to_pylist()):
                ids = encode(text) + packed_eos
                for chunk_index, offset in enumerate(range(0, len(ids), chunk_bytes)):
                    row_indices.append(row_index)
                    chunk_indices.append(chunk_index)
                    chunks.append(ids[offset : offset + chunk_bytes])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pa.array(chunk_indices, pa.int32()),
                    "start": [
                        chunk_index * max_length for chunk_index in chunk_indices
                    ],
                    "length": [len(chunk) // ID_BYTES for chunk in chunks],
                    "ids": chunks,
                }
            )

    return map_batches(
        rows, tokenize_batches, StructType([rows.schema["doc_id"], *chunk_schema])
    )


class TextEncoder:
    """A picklable wrapper that lazily loads its tokenizer, for use on the executors."""

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @cached_property
    def encode(self) -> Callable[[bytes], bytes]:
        """Return a function that encodes UTF-8 text as packed ids, without adding special tokens.

        If a probe text shows that the tokenizer ignores case and whitespace, words are encoded
        individually and cached, which is several times faster than encoding the full text.
        """
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_cached = _WordCache(tokenizer).encode
        encode_full = partial(_encode, tokenizer)
        return (
            encode_cached
            if encode_cached(_PROBE_TEXT) == encode_full(_PROBE_TEXT)
            else encode_full
        )


class _WordCache(dict[bytes, bytes]):
    """A bounded cache mapping short words to their packed token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if plain_match and (base_word := plain_match[1].lower()) != word:
            ids = self[base_word] + self[plain_match[2]]
            if len(self) >= _VARIANT_CACHE_LIMIT:
                return ids
        elif plain_match and word.isascii():
            # Fast path: skip unneeded normalisation and pre-tokenization, which dominate the cost.
            ids = _pack([token.id for token in self._model.tokenize(word.decode())])
        else:
            ids = _encode(self._tokenizer, word)
        if len(self) >= _CACHED_WORDS:
            # Common words tend to be cached first, so evict the newest entries (LIFO).
            for _ in range(_CACHED_WORDS // 8):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
