"""SentencePiece encoding with seeded BPE dropout, and decoding.

Encoding starts from single characters and processes a priority queue of candidate merges, ordered
by descending score and then by position. With dropout, a candidate is skipped when a hash of the
document key, position and piece falls below the dropout rate. Segmentations therefore vary across
documents and seeds, but are deterministic across task retries and all decode to the same text.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when, xxhash64

from hangarcast.llm.arrays import GOLDEN_GAMMA, UINT64_MASK, mix64, lengths_to_offsets
from hangarcast.llm.characters import code_points, utf8_widths
from hangarcast.llm.tasks import apply_arrow_udf, sanitize_text

FOLDER_VARIABLE = "TOKENIZER_DIR"
MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SPACE_MARK = "▁"
# Segments of up to this many characters are processed together in vectorized merge steps.
LOCKSTEP_LENGTH = 64

_UNKNOWN, _MERGED_AWAY = -1, -2
_SENTINEL = np.iinfo(np.int64).max
_POSITION_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model. Piece pairs are keyed by ``left << 32 | right``."""

    surfaces: pa.Array
    character_ids: np.ndarray
    byte_ids: np.ndarray
    ranks: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    neighbours: pd.Index

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``_UNKNOWN`` if it cannot be merged."""
        return self.merged_ids[self.pairs.get_indexer(left << 32 | right)]

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.ListArray:
        """Encode each text as token ids, using its key to seed the dropout."""
        segmentation = _Segmentation(
            self, texts.to_pylist(), keys.fill_null(0).to_numpy(), dropout
        )
        segmentation.merge_all()
        return segmentation.token_ids()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(_UNKNOWN).to_numpy()
        unknown_id = len(self.surfaces) - 1
        pieces = self.surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        return pa.array(
            [t.decode(errors="replace").removeprefix(" ") for t in joined], pa.string()
        )


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default from the ``TOKENIZER_DIR`` directory.

    Only BPE models with byte fallback and no normalization are lossless; others raise ValueError.
    The lookup tables are broadcast, so executors do not need access to the model file.
    """
    model_file = model_file or str(Path(os.environ[FOLDER_VARIABLE]) / MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    all_ids = range(model.vocab_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_ids = {
        model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
        for token_id in all_ids
        if not any(check(token_id) for check in special_checks)
    }
    merges = {
        piece_ids[piece[:split]] << 32 | piece_ids[piece[split:]]: token_id
        for piece, token_id in piece_ids.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_ids and piece[split:] in piece_ids
    }
    characters = {
        ord(piece): token_id for piece, token_id in piece_ids.items() if len(piece) == 1
    }
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    preserves_text = model.normalize(" A  ﬁ ").replace(SPACE_MARK, " ") == "  A  ﬁ "
    is_bpe = len(characters) + len(set(merges.values())) == len(piece_ids)
    if not (preserves_text and is_bpe and all(map(model.is_byte, byte_ids))):
        raise ValueError(f"{model_file} is not a lossless BPE model with byte fallback")

    surfaces = {token_id: piece.encode() for piece, token_id in piece_ids.items()}
    surfaces |= {token_id: bytes([value]) for value, token_id in enumerate(byte_ids)}
    surfaces |= {token_id: b"" for token_id in all_ids if model.is_control(token_id)}
    character_ids = np.full(max(characters) + 2, _UNKNOWN)
    character_ids[list(characters)] = list(characters.values())
    return Vocabulary(
        surfaces=pa.array(
            [
                surfaces.get(token_id, "�".encode())
                for token_id in range(len(all_ids) + 1)
            ]
        ),
        character_ids=character_ids,
        byte_ids=np.array(byte_ids),
        ranks=np.unique(
            [-model.get_score(token_id) for token_id in all_ids], return_inverse=True
        )[1],
        pairs=pd.Index(list(merges)),
        merged_ids=np.array([*merges.values(), _UNKNOWN]),
        neighbours=pd.Index(
            list(
                {
                    piece_ids[a] << 32 | piece_ids[b]
                    for p in piece_ids
                    for a, b in pairwise(p)
                }
            )
        ),
    )


def encode(
    spark: SparkSession,
    text: Column,
    key: Column,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    include_decoded: bool = False,
) -> Column:
    """Encode the full text as a struct with ``token_ids``. Null text gives a null struct.

    Empty text has no tokens. ``key`` is a long column that seeds the dropout. Without dropout the
    ids match SentencePiece's, except that a literal U+2581 is encoded as bytes so that it does not
    decode to a space. ``include_decoded`` adds a ``decoded`` field without a second round trip to
    Python.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must lie between 0 and 1")
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        fields = {"token_ids": broadcast_vocab.value.encode(texts, keys, dropout)}
        if include_decoded:
            fields["decoded"] = broadcast_vocab.value.decode(fields["token_ids"])
        return pa.record_batch(fields).to_struct_array()

    return_type = (
        f"struct<token_ids: array<int>{', decoded: string' if include_decoded else ''}>"
    )
    return when(
        text.isNotNull(),
        apply_arrow_udf(spark, encode_batch, return_type, sanitize_text(text), key),
    )


def decode(spark: SparkSession, token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to text. Null arrays decode to null.

    Control pieces are dropped. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    ids = token_ids.cast("array<int>")
    texts = apply_arrow_udf(
        spark, lambda id_lists: broadcast_vocab.value.decode(id_lists), "string", ids
    )
    return when(token_ids.isNotNull(), texts)


def tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    decode_into: str | None = None,
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` and ``n_tokens``, optionally decoding to ``decode_into``.

    Dropout is keyed by ``seed`` and ``doc_id``, so use a new seed for each epoch. Duplicate rows
    get the same token ids, and rows with a null ``doc_id`` share one key. Null text gives null
    ``token_ids`` and 0 tokens. Existing columns with the output names are overwritten.
    """
    key = xxhash64(lit(seed).cast("long"), "doc_id")
    encoded = encode(
        docs.sparkSession, col("text"), key, vocabulary, dropout, bool(decode_into)
    )
    n_tokens = coalesce(array_size(encoded["token_ids"]), lit(0)).cast("long")
    decoded = {decode_into: encoded["decoded"]} if decode_into else {}
    return docs.withColumns(
        {"token_ids": encoded["token_ids"], "n_tokens": n_tokens, **decoded}
    )


def detokenize(
    docs: DataFrame, vocabulary: Vocabulary, output_column: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` and store the text in ``output_column``."""
    return docs.withColumn(
        output_column, decode(docs.sparkSession, col("token_ids"), vocabulary)
    )


class _Segmentation:
    """A batch of texts as one linked list of symbols, each indexed by its first character's offset.

    The list is split into segments between any two characters that are not adjacent in any piece.
    Merges never cross a segment boundary, so each segment has an independent merge queue.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float
    ):
        texts = [text and f" {text}" for text in texts]
        lengths = [len(text) for text in texts]
        self.vocabulary = vocabulary
        self.threshold = int(dropout * 2**32)
        self.offsets = lengths_to_offsets(lengths)
        self.codes = code_points("".join(texts))
        self.symbols = vocabulary.character_ids.take(self.codes, mode="clip")
        positions = np.arange(len(self.codes) + 1)
        self.following = positions + 1
        self.preceding = positions - 1
        base_keys = (
            keys.astype(np.uint64) - self.offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        )
        self.keys = (
            np.repeat(base_keys, lengths)
            + positions[:-1].view(np.uint64) * GOLDEN_GAMMA
        )
        self.opens = np.ones(len(positions), bool)
        adjacent_pairs = self.symbols[:-1] << 32 | self.symbols[1:]
        self.opens[1:-1] = vocabulary.neighbours.get_indexer(adjacent_pairs) < 0
        self.opens[self.offsets] = True

    def merge_all(self) -> None:
        """Apply BPE merges to every segment."""
        boundaries = np.flatnonzero(self.opens)
        segments = np.column_stack([boundaries[:-1], boundaries[1:]])
        lengths = np.diff(boundaries)
        self._merge_in_lockstep(segments[(lengths > 1) & (lengths <= LOCKSTEP_LENGTH)])
        for start, end in segments[lengths > LOCKSTEP_LENGTH].tolist():
            self._merge_with_heap(start, end)

    def token_ids(self) -> pa.ListArray:
        """Return each text's token ids, using byte fallback for out-of-vocabulary characters."""
        counts = (self.symbols >= 0).astype(np.int64)
        is_unknown = self.symbols == _UNKNOWN
        counts[is_unknown] = utf8_widths(self.codes[is_unknown])
        fallback_bytes = self.codes[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(self.symbols.astype(np.int32), counts)
        ids[ids == _UNKNOWN] = self.vocabulary.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[self.offsets].astype(np.int32), ids
        )

    def _survives(
        self, key: np.ndarray | int, piece: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64((key + piece) & UINT64_MASK) >> 32 >= self.threshold

    def _merge_in_lockstep(self, segments: np.ndarray) -> None:
        """Process every segment's best candidate in each vectorized step, until none remain."""
        symbols = self.symbols
        following = self.following
        preceding = self.preceding
        queue = np.full(len(following), _SENTINEL)
        pieces = np.empty_like(symbols)

        def enqueue_merges(left: np.ndarray) -> None:
            pieces[left] = merged_ids = self.vocabulary.merge(
                symbols[left], symbols[following[left]]
            )
            priority = self.vocabulary.ranks[merged_ids] << _POSITION_BITS | left
            queue[left] = np.where(merged_ids == _UNKNOWN, _SENTINEL, priority)

        enqueue_merges(np.flatnonzero(~self.opens[1:]))
        while len(segments):
            best = np.minimum.reduceat(queue, segments.ravel())[::2]
            active = np.flatnonzero(best != _SENTINEL)
            segments, left = (
                segments.take(active, 0),
                best[active] & (1 << _POSITION_BITS) - 1,
            )
            queue[left] = _SENTINEL
            left = left[self._survives(self.keys[left], pieces[left].view(np.uint64))]
            right = following[left]
            symbols[left], symbols[right], queue[right] = (
                pieces[left],
                _MERGED_AWAY,
                _SENTINEL,
            )
            following[left] = successor = following[right]
            preceding[successor] = left
            enqueue_merges(
                np.concatenate(
                    [preceding[left[~self.opens[left]]], left[~self.opens[successor]]]
                )
            )

    def _merge_with_heap(self, start: int, end: int) -> None:
        """Merge one long segment using a heap, since rescanning for each merge would be quadratic."""
        symbols = [*self.symbols[start:end].tolist(), _UNKNOWN]
        keys = self.keys[start:end].tolist()
        following = list(range(1, len(symbols) + 1))
        preceding = list(range(-1, len(symbols)))
        vocabulary, queue = self.vocabulary, []

        def enqueue_merge(left: int, right: int) -> None:
            if (pair := symbols[left] << 32 | symbols[right]) in vocabulary.pairs:
                piece = vocabulary.merged_ids.item(vocabulary.pairs.get_loc(pair))
                heapq.heappush(queue, (vocabulary.ranks.item(piece), left, pair, piece))

        for left in range(end - start - 1):
            enqueue_merge(left, left + 1)
        while queue:
            _, left, pair, piece = heapq.heappop(queue)
            right = following[left]
            if symbols[left] << 32 | symbols[right] == pair and self._survives(
                keys[left], piece
            ):
                symbols[left], symbols[right] = piece, _MERGED_AWAY
                following[left] = following[right]
                preceding[following[left]] = left
                enqueue_merge(preceding[left], left)
                enqueue_merge(left, following[left])
        self.symbols[start:end] = symbols[:-1]
