"""Stub model with hard-coded weights, serialized directly to ONNX so no exporter is needed."""

import numpy as np

_FLOAT = 1


def build_seasonal_naive_model(spread: float) -> bytes:
    """Build a model that repeats its 24 inputs as three quantiles, offset by 0 and +/- ``spread``."""
    offsets = np.array([-spread, 0, spread], dtype="<f4").tobytes()
    axes = _encode_message((1, "axes"), (8, 1), (20, 7))
    graph = _encode_message(
        (1, _encode_message((1, "context"), (2, "day"), (4, "Unsqueeze"), (5, axes))),
        (1, _encode_message((1, "day"), (1, "offsets"), (2, "quantiles"), (4, "Add"))),
        (2, "repeat_day"),
        (5, _encode_message((1, 3), (1, 1), (2, _FLOAT), (8, "offsets"), (9, offsets))),
        (11, _tensor_info("context", 24)),
        (12, _tensor_info("quantiles", 3, 24)),
    )
    return _encode_message((1, 7), (7, graph), (8, _encode_message((2, 11))))


def _tensor_info(name: str, *dims: int) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "batch"))),
        *((1, _encode_message((1, dim))) for dim in dims)
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, _FLOAT), (2, shape)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
