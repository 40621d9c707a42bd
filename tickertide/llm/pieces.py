"""Encode texts into their n-best SentencePiece segmentations and decode token ids.

Each text is split into chunks at boundaries that no piece can span. Chunks are independent, so each
distinct chunk is segmented once per batch. A text's n-best paths can differ from the best path only
in the n - 1 chunks with the lowest-cost alternatives, so the search is restricted to those chunks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    get,
    make_valid_utf8,
    reverse,
    size,
)
from sentencepiece import SentencePieceProcessor

from tickertide.llm.batches import limit_arrow_batch_size, apply_text_udf
from tickertide.llm.lattice import Lattice, PieceIndex
from tickertide.llm.merges import apply_bpe_merges
from tickertide.llm.model_file import ModelSettings

DEFAULT_MODEL = "piece_bpe_32k.model"
N_BEST = 4
SCORE_UNIT = 2.0**-20

_BYTE_PENALTY = 10.0
_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("ids", _IDS_TYPE)]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODING_SCHEMA = (
    "ids array<int>, score double, round_trip boolean, runners_up array<struct<score: double, "
    "edits: array<struct<start: int, length: int, ids: array<int>>>>>, bpe_ids array<int>"
)


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and the offsets of its strings."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary: the bytes of each token id and the prefix added to every text.

    ``merge_priorities`` is set only for BPE models, and ``normaliser`` only for models whose
    normalisation rules modify the text.
    """

    index: PieceIndex
    spellings: pa.Array
    prefix: str
    merge_priorities: np.ndarray | None
    normaliser: SentencePieceProcessor | None = None

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Normalise and prefix the texts for segmentation."""
        if self.normaliser is not None:
            normalised = pa.array(
                map(self.normaliser.normalize, texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalised, "▁", " ")
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def encode_batch(self, texts: pa.Array, n_best: int) -> pa.Array:
        """Encode each text as a struct with the fields documented in ``encode``."""
        data, text_offsets = _strings_to_buffers(self.prepared(texts))
        is_boundary = self.index.can_cut(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_chunks = _buffers_to_strings(data, boundaries).dictionary_encode()
        lattice = Lattice(self.index, *_strings_to_buffers(encoded_chunks.dictionary))
        chunk_ids = encoded_chunks.indices.to_numpy()
        chunk_offsets = np.searchsorted(boundaries, text_offsets)

        def gather_text_ids(
            offsets: np.ndarray, ids: np.ndarray
        ) -> tuple[pa.Array, np.ndarray]:
            """Expand distinct chunks' ids into per-text ids and each chunk's token offset."""
            ids_per_chunk = pa.ListArray.from_arrays(offsets, ids).take(
                encoded_chunks.indices
            )
            starts = ids_per_chunk.offsets.to_numpy()
            return (
                pa.ListArray.from_arrays(starts[chunk_offsets], ids_per_chunk.values),
                starts,
            )

        ids, token_offsets = gather_text_ids(lattice.id_offsets, lattice.ids)
        bpe_ids = pa.nulls(len(texts), _IDS_TYPE)
        if self.merge_priorities is not None:
            bpe_ids, _ = gather_text_ids(
                *apply_bpe_merges(lattice, self.merge_priorities)
            )
        scores = np.diff(
            np.concatenate([[0], lattice.scores[chunk_ids].cumsum()])[chunk_offsets]
        )
        alternatives = [
            _get_alternative_segmentations(
                lattice,
                chunk_ids[start:end],
                token_offsets[start:end],
                score,
                n_best - 1,
            )
            for score, (start, end) in zip(
                scores.tolist(), pairwise(chunk_offsets), strict=True
            )
        ]
        fields = {
            "ids": ids,
            "score": pa.array(scores * SCORE_UNIT),
            "round_trip": pc.equal(self.decode_batch(ids), texts.cast(pa.binary())),
            "runners_up": pa.array(alternatives, _ALTERNATIVES_TYPE),
            "bpe_ids": bpe_ids,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes and strip the prefix."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self.spellings) - 1
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < empty_token_id), flat_ids, empty_token_id
        )
        data, offsets = _strings_to_buffers(self.spellings.take(valid_ids))
        ends = ids.value_lengths().fill_null(0).to_numpy().cumsum()
        decoded = _buffers_to_strings(data, offsets[np.concatenate([[0], ends])])
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)


def _get_alternative_segmentations(
    lattice: Lattice,
    chunk_ids: np.ndarray,
    token_offsets: np.ndarray,
    best_score: int,
    limit: int,
) -> list[tuple]:
    """Return a text's next-best segmentations as (score, edits to the best path) tuples."""
    if not limit or not len(chunk_ids):
        return []
    positions = np.sort(lattice.detours[chunk_ids].argsort(kind="stable")[:limit])
    candidate_chunks = chunk_ids[positions].tolist()
    best_path = [
        lattice.ids[slice(*lattice.id_offsets[n : n + 2])].tolist()
        for n in candidate_chunks
    ]
    alternatives = (
        candidate
        for candidate in lattice.paths(candidate_chunks)
        if candidate[1] != best_path
    )
    results = []
    for loss, path in islice(alternatives, limit):
        aligned_chunks = zip(
            (token_offsets[positions] - token_offsets[0]).tolist(),
            best_path,
            path,
            strict=True,
        )
        edits = [
            (start, len(old), new) for start, old, new in aligned_chunks if new != old
        ]
        results.append(((best_score - loss) * SCORE_UNIT, edits))
    return results


def load_vocabulary(
    model_file: str | None = None, normalise: bool = True
) -> Vocabulary:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram scores are already log-probabilities. BPE models only rank their pieces, so the ranks
    are converted to log-probabilities using Zipf's law. The resulting best path often, but not
    always, matches the segmentation produced by BPE merges. Byte-fallback pieces score lower than
    all other pieces.

    The model's normalisation rules are applied unless ``normalise`` is false.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file)
    settings = ModelSettings.of(model.serialized_model_proto())
    piece_ids = list(range(model.get_piece_size()))
    piece_bytes, piece_to_id = [], {}
    for piece_id, piece in enumerate(model.id_to_piece(piece_ids)):
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(piece.replace("▁", " ").encode())
            piece_to_id[piece_bytes[-1]] = piece_id

    scores = np.array(model.get_score(piece_ids))
    regular_ids = list(piece_to_id.values())
    priorities = None
    if settings.is_bpe:
        priorities = np.unique(scores, return_inverse=True)[1] + 1
        zipf_weights = 1 / np.array(regular_ids, float).clip(1)
        scores[regular_ids] = np.log(zipf_weights / zipf_weights.sum())
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    scores[byte_ids] = scores[regular_ids].min() - _BYTE_PENALTY
    index = PieceIndex(
        piece_to_id, byte_ids, np.round(scores / SCORE_UNIT).astype(np.int64)
    )
    prefix = " " if model.normalize("a").startswith("▁") else ""
    normaliser = model if normalise and settings.changes_texts else None
    piece_bytes = pa.array([*piece_bytes, b""], pa.binary())
    return Vocabulary(index, piece_bytes, prefix, priorities, normaliser)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST
) -> DataFrame:
    """Compute the ``n_best`` segmentations of each row's text, without truncation.

    Returns ``doc_id``, the best segmentation's ``ids`` and ``score``, ``round_trip`` (whether
    decoding reproduces the text), ``runners_up``, ``bpe_ids`` and ``n_tokens``. Each runner-up is
    stored as a score and a list of edits to the best ids; use ``get_segmentation`` to apply them.
    ``bpe_ids`` is the output of a BPE model's native encoder, and is null for other models. Train
    on that column when available, since it matches the tokenizer's output at inference time.

    Null or empty texts get no ids and a score of 0. Texts with fewer than ``n_best`` segmentations
    return all of them, and tie order depends only on the text. Duplicate rows and rows with a null
    id are encoded normally. Other columns are ignored, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encoding = apply_text_udf(
        docs_df.sparkSession,
        lambda texts: vocabulary.encode_batch(texts, n_best),
        _ENCODING_SCHEMA,
    )
    encoded_df = docs_df.select("doc_id", encoding.alias("encoding")).select(
        "doc_id", "encoding.*"
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def get_segmentation(rank: int) -> Column:
    """Return the token ids at the 1-based ``rank`` in ``encode`` output, or null if absent."""
    if rank == 1:
        return col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(
        reverse(get("runners_up", rank - 2)["edits"]), col("ids"), apply_edit
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null lists, null ids, special tokens and out-of-vocabulary ids decode to the empty string.
    Invalid UTF-8 is replaced with U+FFFD. Lists of any length, duplicate rows and rows with a null
    id are decoded normally. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return vocabulary.decode_batch(ids)

    limit_arrow_batch_size(df.sparkSession)
    return df.select(
        "doc_id", make_valid_utf8(decode_udf("ids").cast("string")).alias("text")
    )
