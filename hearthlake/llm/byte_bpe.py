"""Byte-level BPE on the SentencePiece runtime, producing the same token ids as tiktoken for the same ranks.

SentencePiece merges characters, highest score first, so each byte is mapped to a unique character, each
piece is scored by its negative rank, and the model is serialised directly with normalisation disabled.
Texts are split into pre-tokens by a regex, and each distinct pre-token is encoded once per slice. No shuffle is needed.
"""

import codecs
import struct
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hearthlake.llm.ragged import slices_by_weight
from hearthlake.llm.texts import text_slices, sanitize_text

# Pre-tokenization pattern of the 50k vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b in the model. None of these characters is special to SentencePiece.
_TO_MODEL = "".join(chr(0x100 + byte) for byte in range(256))
_FROM_MODEL = {ord(character): byte for byte, character in enumerate(_TO_MODEL)}

# Unassigned or recently assigned Unicode characters. Regex libraries disagree on whether they are letters.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

_IDS_PER_SLICE = 1 << 20


class ByteBpe:
    """A tokenizer whose `encode` and `decode` are column functions. Only the serialised model is sent to tasks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must count from zero without gaps.")
        self.model = serialize_model(ranks)
        self.pattern = pattern

    def encode(self, column: str = "text") -> Column:
        """Encode each full text as token ids, without special tokens. Null or empty text yields an empty array."""
        return self._of_texts(_Codec.encode, "array<int>", column)

    def decode(self, column: str = "token_ids") -> Column:
        """Decode each id array to bytes, or to null if it is null or contains a null. Unknown ids raise an error."""

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.model, self.pattern)
            for id_lists in batches:
                for row_slice in slices_by_weight(
                    np.diff(id_lists.offsets.to_numpy()), _IDS_PER_SLICE
                ):
                    yield codec.decode(pa.concat_arrays([id_lists[row_slice]]))

        return arrow_udf(decode, "binary")(column)

    def round_trip(self, column: str = "text") -> Column:
        """Encode and decode each text in one Python process, returning a struct of `token_ids` and `decoded` bytes."""
        return self._of_texts(
            _Codec.round_trip, "token_ids array<int>, decoded binary", column
        )

    def _of_texts(
        self,
        method: Callable[["_Codec", pa.Array], pa.Array],
        return_type: str,
        column: str,
    ) -> Column:
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.model, self.pattern)
            for texts in batches:
                for row_slice in text_slices(texts):
                    yield method(codec, texts[row_slice])

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference to its result.
        return arrow_udf(tokenize, return_type).asNondeterministic()(
            sanitize_text(column)
        )


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece `ModelProto` with ranks as piece ids. The required unknown piece comes last."""
    pieces = [
        _encode_message_field(
            1,
            _encode_message_field(1, _to_model_piece(piece).encode())
            + _encode_float_field(2, -rank),
        )
        for piece, rank in sorted(ranks.items(), key=lambda entry: entry[1])
    ]
    unknown_piece = _encode_message_field(
        1, _encode_message_field(1, b"<unk>") + _encode_int_field(3, 2)
    )  # type: UNKNOWN
    trainer_spec = _encode_message_field(2, _encode_int_field(3, 2))  # model_type: BPE
    # Disable fields 3 to 5, which would add a leading space, collapse spaces and escape them.
    normalizer_spec = _encode_message_field(
        3,
        _encode_message_field(1, b"identity")
        + b"".join(_encode_int_field(field, 0) for field in (3, 4, 5)),
    )
    return b"".join([*pieces, unknown_piece, trainer_spec, normalizer_spec])


class _Codec:
    """A per-task encoder and decoder, loaded from the serialised model."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._pieces = pa.array(
            [piece.translate(_FROM_MODEL).encode("latin-1") for piece in pieces],
            pa.binary(),
        )
        self._pattern = regex.compile(pattern)
        # Slower fallback that uses the same Unicode version as tiktoken.
        self._careful_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        has_unassigned_chars = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        pre_token_lists = pa.array(
            map(self._split, texts.to_pylist(), has_unassigned_chars),
            pa.list_(pa.binary()),
        )
        pre_tokens = pre_token_lists.values.dictionary_encode()
        ids = self._ids_of(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_token_lists.offsets), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        piece_lists = pa.ListArray.from_arrays(
            id_lists.offsets,
            self._pieces.take(id_lists.values),
            mask=id_lists.is_null(),
        )
        return pc.binary_join(piece_lists, b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _split(self, text: str, has_unassigned_chars: bool) -> list[str]:
        if has_unassigned_chars:
            return [
                pre_token
                for pre_token, _ in self._careful_splitter.pre_tokenize_str(text)
            ]
        return self._pattern.findall(text, concurrent=False)

    def _ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens. An exact vocabulary match yields a single id, even if BPE merges would not produce it."""
        merged_ids = self._processor.encode(
            list(map(_to_model_piece, pre_tokens.to_numpy(zero_copy_only=False))),
            num_threads=1,
        )
        exact_ids = pc.index_in(pre_tokens, self._pieces)
        exact_id_lists = pa.ListArray.from_arrays(
            np.arange(len(exact_ids) + 1), exact_ids.fill_null(0)
        )
        return pc.if_else(
            exact_ids.is_valid(),
            exact_id_lists,
            pa.array(merged_ids, exact_id_lists.type),
        )


def _to_model_piece(piece: bytes) -> str:
    return codecs.charmap_decode(piece, "strict", _TO_MODEL)[0]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_int_field(field: int, value: int) -> bytes:
    return _encode_varint(field << 3) + _encode_varint(value)


def _encode_message_field(field: int, content: bytes) -> bytes:
    return _encode_varint(field << 3 | 2) + _encode_varint(len(content)) + content


def _encode_float_field(field: int, value: float) -> bytes:
    return _encode_varint(field << 3 | 5) + struct.pack("<f", value)
