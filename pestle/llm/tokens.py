"""Count tokens per text without materialising the tokens of a whole text.

Texts are split into chunks at the tokenizer's own boundaries, so the chunk counts sum to the count
of the text. Chunks repeat in natural text, so they are deduplicated and encoded only once per slice.
The tokenizer receives batches of roughly equal byte size, and the UDF returns only counts.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pestle.llm.batches import batch_ranges_by_bytes, segment_sums
from pestle.llm.rows import text_or_empty

SPACE, NEWLINE = b" \n"
# UTF-8 lead bytes that never start a whitespace character. C2, E1, E2 and E3 can start Unicode spaces.
IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    slice_bytes: int = 8 << 20,
    batch_bytes: int = 128 << 10,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the whole text without added special tokens, truncation or padding.

    ``tokenizer_file`` is a ``tokenizers`` .json or a SentencePiece .model that is read on the driver
    and broadcast. Each task splits ``slice_bytes`` of text at a time and encodes ``batch_bytes`` per
    call; neither affects the counts. Texts are encoded whole if the tokenizer has no known safe split
    points, and a span without whitespace is never split.

    Null and empty texts have 0 tokens. Rows are counted independently, so ids and duplicates do not
    matter. Special tokens within a text get the tokenizer library's default handling.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(f"{path.name} does not end in one of {', '.join(ENCODERS)}")
    encoder_class = ENCODERS[path.suffix]
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_class(tokenizer_broadcast.value)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row_slice in batch_ranges_by_bytes(texts, slice_bytes):
                counts[row_slice] = _count(encoder, texts[row_slice], batch_bytes)
            yield pa.array(counts)

    return docs.withColumn("n_tokens", token_counts(F.make_valid_utf8(text_or_empty())))


class _JsonEncoder:
    """A ``tokenizers`` model. The byte-level regex always starts a token at the last whitespace before a word."""

    drops_blank_at_cut = False

    def __init__(self, model_bytes: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(model_bytes)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        self._may_follow_cut = IS_WORD_START_BYTE & (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(
                token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
                for token in added_tokens
            )
        )
        # Added tokens are extracted first, so the whitespace before one stays together like trailing whitespace.
        self._may_follow_cut[
            [token["content"].encode()[0] for token in added_tokens]
        ] = False

    def cuts(self, data: np.ndarray) -> np.ndarray:
        whitespace_positions = np.flatnonzero(
            (data[:-1] == SPACE) | (data[:-1] == NEWLINE)
        )
        return whitespace_positions[
            self._may_follow_cut[data[whitespace_positions + 1]]
        ]

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            )
        )


class _SentencePieceEncoder:
    """A SentencePiece model. It prepends a space to each chunk, so a single space between words can be dropped."""

    drops_blank_at_cut = True

    def __init__(self, model_bytes: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_bytes)
        vocabulary = self._processor.id_to_piece(list(range(len(self._processor))))
        spans_words = any(re.search("[^▁]▁", piece) for piece in vocabulary)
        self._may_cut = not spans_words and self._processor.normalize("a b") == "▁a▁b"

    def cuts(self, data: np.ndarray) -> np.ndarray:
        space_positions = np.flatnonzero(data[1:-1] == SPACE) + 1
        # Do not split after the last byte of the model's whitespace marker, which may merge with a following space.
        follows_word = (data[space_positions - 1] > SPACE) & (
            data[space_positions - 1] != "▁".encode()[-1]
        )
        return space_positions[
            follows_word & IS_WORD_START_BYTE[data[space_positions + 1]] & self._may_cut
        ]

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(chunks, num_threads=1)))


ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


def _count(
    encoder: _JsonEncoder | _SentencePieceEncoder, texts: pa.Array, batch_bytes: int
) -> np.ndarray:
    chunks, chunk_offsets = _split_texts(encoder, texts)
    encoded = chunks.dictionary_encode()
    lengths = np.zeros(len(encoded.dictionary), np.int64)
    for batch in batch_ranges_by_bytes(encoded.dictionary, batch_bytes):
        lengths[batch] = encoder.lengths(
            encoded.dictionary[batch].to_numpy(zero_copy_only=False).tolist()
        )
    return segment_sums(lengths[encoded.indices.to_numpy()], chunk_offsets)


def _split_texts(
    encoder: _JsonEncoder | _SentencePieceEncoder, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts in order, and the offset of each text's first chunk."""
    large_texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = large_texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    # A split point depends on the bytes on both sides, so both must belong to the same text.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    splits = encoder.cuts(data)
    splits = splits[~is_boundary[splits] & ~is_boundary[splits + 1]]
    splits_before = np.searchsorted(splits, offsets)
    if encoder.drops_blank_at_cut:
        data = np.delete(data, splits)
        splits = splits - np.arange(len(splits))
        offsets = offsets - splits_before
    starts = np.insert(splits, splits_before, offsets)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return chunks, splits_before + np.arange(len(offsets))
