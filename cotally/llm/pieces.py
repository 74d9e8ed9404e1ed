"""SentencePiece encoding and decoding for DataFrames, matching the reference library exactly.

Each batch of texts is split wherever two adjacent bytes never appear together in a piece, since no merge can cross
such a boundary. The distinct segments are encoded by backtracking (:mod:`.backtracking`), and their token ids are
reassembled with vectorized operations. No shuffle is needed, and texts are never truncated.

Each input row produces one output row, and empty input produces empty output. Null text and null ids are treated as
empty. ``text`` and ``ids`` are replaced; all other columns pass through.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from cotally.functions.columns import quoted
from cotally.llm.backtracking import BacktrackingEncoder
from cotally.llm.batches import Batches, map_batches, sanitize_utf8
from cotally.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_SIGN, PieceModel

_Conversion = Callable[[pa.Array], list[pa.Array]]

_TOKEN_ID_DTYPE = np.dtype("<i4")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    begin_and_end: bool = True,
    packed: bool = False,
    round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with token ``ids``: an array, or little-endian int32 bytes if ``packed`` is set.

    ``round_trip`` also decodes the ids in the same task, adding the ``text`` that :func:`decode` would return.
    """
    prefix = " " if model.dummy_prefix else ""

    def make_converter() -> _Conversion:
        encoder = BacktrackingEncoder(model)
        boundary_table = _build_boundary_table(model)
        decode_ids = _make_decoder(model)

        def encode_texts(texts: pa.Array) -> list[pa.Array]:
            normalized = [
                (text and prefix + text.replace(SPACE_SIGN, " ")).encode()
                for text in texts.to_pylist()
            ]
            ids, offsets = _encode_batch(normalized, encoder, boundary_table)
            if begin_and_end:
                ids = np.insert(
                    ids,
                    np.repeat(offsets, 2)[1:-1],
                    np.tile([model.begin_id, model.end_id], len(texts)),
                )
                offsets = offsets + 2 * np.arange(len(offsets))
            if packed:
                encoded = _split_buffer(ids, offsets * _TOKEN_ID_DTYPE.itemsize).cast(
                    pa.binary()
                )
            else:
                encoded = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            return (
                [encoded, pa.array(map(decode_ids, np.split(ids, offsets[1:-1])))]
                if round_trip
                else [encoded]
            )

        return encode_texts

    output_fields = StructType().add(
        "ids", BinaryType() if packed else ArrayType(IntegerType())
    )
    return _convert(
        docs,
        sanitize_utf8("text"),
        make_converter,
        output_fields.add("text", "string") if round_trip else output_fields,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` (an array or packed bytes) into a ``text`` column.

    Control tokens produce no output, and each invalid UTF-8 byte becomes U+FFFD. Null array elements are skipped,
    and an out-of-vocabulary id raises an error.
    """
    packed = df.schema["ids"].dataType == BinaryType()

    def extract_ids(value: pa.Scalar) -> np.ndarray:
        if not value.is_valid:
            return np.empty(0, _TOKEN_ID_DTYPE)
        return (
            np.frombuffer(value.as_buffer(), _TOKEN_ID_DTYPE)
            if packed
            else value.values.drop_null().to_numpy()
        )

    def make_converter() -> _Conversion:
        decode_ids = _make_decoder(model)
        return lambda values: [
            pa.array([decode_ids(extract_ids(value)) for value in values], pa.string())
        ]

    return _convert(df, col("ids"), make_converter, StructType().add("text", "string"))


def _convert(
    df: DataFrame,
    input_col: Column,
    make_converter: Callable[[], _Conversion],
    output_fields: StructType,
) -> DataFrame:
    """Replace ``text`` with ``output_fields``, computed from ``input_col`` by a converter built once per task."""
    passthrough = df.drop("text", *output_fields.names)
    # Rename columns by position, because Spark cannot pass every column name to Python.
    renamed = df.select(*map(quoted, passthrough.columns), input_col).toDF(
        *map(str, range(len(passthrough.columns) + 1))
    )
    schema = StructType([*renamed.schema[:-1], *output_fields])

    def convert_batches(batches: Batches) -> Batches:
        convert = None
        for batch in batches:
            convert = convert or make_converter()
            yield pa.record_batch(
                [*batch.columns[:-1], *convert(batch.columns[-1])], schema.names
            )

    return map_batches(renamed, convert_batches, schema).toDF(
        *passthrough.columns, *output_fields.names
    )


def _make_decoder(model: PieceModel) -> Callable[[np.ndarray], str]:
    surfaces = pa.array(model.surfaces, pa.large_binary())
    kinds = np.array(model.kinds, np.int8)

    def decode_ids(ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        token_kinds = kinds.take(ids)
        # A multi-byte character cannot span separate runs of byte pieces.
        split_points = (
            np.flatnonzero((token_kinds[:-2] == BYTE) & (token_kinds[1:-1] == CONTROL))
            + 1
        )
        text = "".join(
            _decode_utf8(_flatten_to_buffer(surfaces.take(run))[0].to_pybytes())
            for run in np.split(ids, split_points)
        )
        starts_with_normal_piece = (
            token_kinds[np.argmax(token_kinds != CONTROL)] == NORMAL
        )
        return (
            text.removeprefix(" ")
            if model.dummy_prefix and starts_with_normal_piece
            else text
        )

    return decode_ids


def _build_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split.

    Entry ``256 * a + b`` is true if byte ``b`` starts a character and never follows byte ``a`` within a piece.
    """
    boundary_table = np.ones((256, 256), bool)
    boundary_table[:, 0x80:0xC0] = False
    pieces = (
        surface for surface, kind in zip(model.surfaces, model.kinds) if kind == NORMAL
    )
    # 0xFF never occurs in valid UTF-8, so it is a safe separator.
    data = np.frombuffer(b"\xff".join(pieces), np.uint8)
    boundary_table[data[:-1], data[1:]] = False
    return boundary_table.ravel()


def _encode_batch(
    texts: list[bytes], encoder: BacktrackingEncoder, boundary_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = _split_buffer(data, segment_offsets).dictionary_encode()
    encoded = encoder.encode_all(
        segments.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    )
    ids, offsets = _flatten_to_buffer(
        pa.array(encoded, pa.large_binary()).take(segments.indices)
    )
    return (
        np.frombuffer(ids, _TOKEN_ID_DTYPE),
        offsets[np.searchsorted(segment_offsets, text_offsets)]
        // _TOKEN_ID_DTYPE.itemsize,
    )


def _split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _flatten_to_buffer(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a binary array's data buffer and offsets; the inverse of :func:`_split_buffer`."""
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
    return values.buffers()[2].slice(0, offsets[-1]), offsets


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
