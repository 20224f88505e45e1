"""Byte-level BPE over a corpus: encoding, decoding, and re-encoding after appends and edits.

Each task pre-tokenizes a few megabytes of text at a time, runs the dynamic programming algorithm
in ``prefixes`` once per distinct piece, and gathers the results. None of the operators shuffles.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws

from quayhouse.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets
from quayhouse.llm.pieces import pretokenize
from quayhouse.llm.prefixes import Vocabulary
from quayhouse.llm.tasks import map_texts, with_struct_fields
from quayhouse.storage import read_text

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for the 50k byte-level vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger slices contain more duplicate pieces, which only need to be encoded once.
_SLICE_BYTES = 3 * 2**20
_DECODE_BATCH_ROWS = 256
_PREFIX_ENCODING_SCHEMA = "token_ids array<int>, last_tokens array<int>"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and a regex that splits the entire text into separately encoded pieces."""

    vocabulary: Vocabulary
    pattern: str = PRETOKENIZE_PATTERN

    def encode(self, texts: pa.Array, keep_prefixes: bool) -> pa.StructArray:
        """Return ``token_ids`` for each text, plus ``last_tokens`` if ``keep_prefixes`` is set."""
        pieces = [
            pa.array(chunk, pa.string()) for chunk in pretokenize(texts, self.pattern)
        ]
        piece_offsets = lengths_to_offsets([len(chunk) for chunk in pieces])
        dict_encoded = (
            pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
        )

        def gather_by_text(per_piece: pa.ListArray) -> pa.ListArray:
            gathered = per_piece.take(dict_encoded.indices)
            return to_list_array(
                gathered.offsets.to_numpy()[piece_offsets], gathered.values
            )

        last_tokens = self.vocabulary.last_tokens(dict_encoded.dictionary).astype(
            np.int32
        )
        columns = {
            "token_ids": gather_by_text(
                self._traced(dict_encoded.dictionary, last_tokens)
            )
        }
        if keep_prefixes:
            columns["last_tokens"] = gather_by_text(
                to_list_array(flatten_bytes(dict_encoded.dictionary)[1], last_tokens)
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each ID list to bytes. A null list or a null or unknown ID decodes to null."""
        tokens = self.vocabulary.tokens
        ids = token_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(to_list_array(offsets, tokens.take(valid_ids)), b"")
        return pc.if_else(token_ids.is_valid(), decoded, None)

    def reencode(
        self, old_text: str, last_tokens: np.ndarray, new_text: str
    ) -> dict[str, object]:
        """Encode ``new_text`` incrementally, reusing the ``last_tokens`` of ``old_text``.

        Only prefixes from the first changed byte through the last changed piece are recomputed.
        """
        pretokenized = pretokenize(pa.array([old_text, new_text]), self.pattern)
        old_pieces, new_pieces = (
            [piece.encode() for piece in pieces] for pieces in pretokenized
        )
        offsets = lengths_to_offsets([len(piece) for piece in old_pieces])
        if len(last_tokens) != offsets[-1]:
            old_pieces, offsets, last_tokens = [], offsets[:1], last_tokens[:0]
        prefix_len = _common_prefix_length(old_pieces, new_pieces)
        suffix_len = _common_prefix_length(
            old_pieces[prefix_len:][::-1], new_pieces[prefix_len:][::-1]
        )

        first_changed, *other_changed = new_pieces[
            prefix_len : len(new_pieces) - suffix_len
        ] or [b""]
        unchanged_bytes = _common_prefix_length(
            b"".join(old_pieces[prefix_len : prefix_len + 1]), first_changed
        )
        new_last_tokens = np.concatenate(
            [
                last_tokens[: offsets[prefix_len]],
                self.vocabulary.extended(
                    first_changed, last_tokens[offsets[prefix_len] :][:unchanged_bytes]
                ),
                self.vocabulary.last_tokens(pa.array(other_changed, pa.binary())),
                last_tokens[offsets[len(old_pieces) - suffix_len] :],
            ],
            dtype=np.int32,
        )
        token_ids = (
            self._traced(pa.array(new_pieces, pa.binary()), new_last_tokens)
            .flatten()
            .to_numpy()
        )
        return {
            "text": new_text,
            "token_ids": token_ids,
            "last_tokens": new_last_tokens,
        }

    def _traced(self, pieces: pa.Array, last_tokens: np.ndarray) -> pa.ListArray:
        """Backtrack through ``last_tokens`` to recover the token IDs of each piece.

        A piece that is in the vocabulary stays a single token, even if no merge produces it.
        """
        vocabulary = self.vocabulary
        offsets = flatten_bytes(pieces)[1]
        if len(vocabulary.unmergeable):
            unmergeable_tokens = vocabulary.tokens.take(vocabulary.unmergeable)
            match_idx = (
                pc.index_in(pieces.cast(pa.binary()), unmergeable_tokens)
                .fill_null(-1)
                .to_numpy()
            )
            last_tokens = last_tokens.copy()
            last_tokens[offsets[1:][match_idx >= 0] - 1] = vocabulary.unmergeable[
                match_idx[match_idx >= 0]
            ]
        ends = vocabulary.token_ends(last_tokens, offsets)
        return to_list_array(np.searchsorted(ends, offsets), last_tokens[ends])


def load_tokenizer(
    spark: SparkSession,
    ranks_file: str | None = None,
    pattern: str = PRETOKENIZE_PATTERN,
) -> Tokenizer:
    """Load a ``.tiktoken`` file from any Hadoop file system. Executors do not need a copy.

    Defaults to ``DEFAULT_RANKS`` in the local directory given by ``TOKENIZER_DIR``.
    """
    if ranks_file is None:
        ranks_file = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
        )
    return Tokenizer(
        Vocabulary.parse(read_text(spark, ranks_file).splitlines()), pattern
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, keep_prefixes: bool = False
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    ``keep_prefixes`` also adds ``last_tokens`` (one ID per byte) for reuse by ``append`` and
    ``reencode_edited_text``. Null and empty texts produce no tokens. Runtime is linear in text
    length, even for a single very long word. Duplicate rows are preserved, and output columns
    overwrite existing columns with the same name.
    """
    result_schema = _PREFIX_ENCODING_SCHEMA if keep_prefixes else "token_ids array<int>"
    encoded = map_texts(
        "text",
        lambda texts: tokenizer.encode(texts, keep_prefixes),
        result_schema,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, encoded)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or unknown ID.
    """

    @arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        batch_size = _DECODE_BATCH_ROWS
        starts = range(0, len(token_ids) or 1, batch_size)
        return pa.concat_arrays(
            [tokenizer.decode(token_ids.slice(start, batch_size)) for start in starts]
        )

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single pass, adding ``packed_ids`` and ``decoded``.

    IDs are packed as little-endian uint32, the format that data loaders memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = tokenizer.encode(texts, keep_prefixes=False).field("token_ids")
        rows = token_ids.to_numpy(zero_copy_only=False)
        packed = pa.array([row.astype("<u4").tobytes() for row in rows], pa.binary())
        columns = [packed, tokenizer.decode(token_ids)]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    result_schema = "packed_ids binary, decoded binary"
    return with_struct_fields(
        docs, map_texts("text", encode_and_decode, result_schema, _SLICE_BYTES)
    )


def reencode_edited_text(
    encoded_docs: DataFrame, tokenizer: Tokenizer, new_text: Column | str
) -> DataFrame:
    """Replace ``text`` with the ``new_text`` column and update ``token_ids`` and ``last_tokens``.

    The result is identical to ``encode``, but stored prefixes are reused before and after the
    edit. Null text is treated as empty. Rows without ``last_tokens`` are encoded from scratch.
    """
    ids_type = pa.list_(pa.int32())
    row_type = pa.struct(
        {"text": pa.string(), "token_ids": ids_type, "last_tokens": ids_type}
    )

    @arrow_udf(f"text string, {_PREFIX_ENCODING_SCHEMA}")
    def reencode_udf(
        old_texts: pa.Array, last_tokens: pa.Array, new_texts: pa.Array
    ) -> pa.Array:
        prefixes = last_tokens.fill_null([]).to_numpy(zero_copy_only=False)
        rows = zip(
            old_texts.fill_null("").to_pylist(),
            prefixes,
            new_texts.fill_null("").to_pylist(),
        )
        return pa.array([tokenizer.reencode(*row) for row in rows], row_type)

    return with_struct_fields(
        encoded_docs, reencode_udf("text", "last_tokens", new_text)
    )


def append(
    encoded_docs: DataFrame, tokenizer: Tokenizer, suffix: Column | str
) -> DataFrame:
    """Append the ``suffix`` column to ``text`` and re-encode. A null suffix appends nothing."""
    return reencode_edited_text(encoded_docs, tokenizer, concat_ws("", "text", suffix))


def _common_prefix_length(left: bytes | list[bytes], right: bytes | list[bytes]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
