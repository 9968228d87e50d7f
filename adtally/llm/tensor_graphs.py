"""Build ONNX computation graphs and run them inside a Spark task.

ONNX Runtime is much faster than NumPy at small matrix multiplications and exponentials on CPUs
without AVX-512. The protobuf field numbers below come from ``onnx.proto``.
"""

import os
from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike, DTypeLike

_FORMAT_VERSION = 8
_OPSET_VERSION = 18
_ELEMENT_TYPES = {"float32": 1, "int32": 6, "int64": 7, "float64": 11}
_WHOLE_NUMBER, _WHOLE_NUMBERS = 2, 7


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value % 2**64, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    """Encode a protobuf field, repeated once per value."""
    encoded = b""
    for value in values:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_attribute(name: str, value: int | tuple[int, ...]) -> bytes:
    if isinstance(value, int):
        return (
            _encode_field(1, name)
            + _encode_field(3, value)
            + _encode_field(20, _WHOLE_NUMBER)
        )
    return (
        _encode_field(1, name)
        + _encode_field(8, *value)
        + _encode_field(20, _WHOLE_NUMBERS)
    )


class Graph:
    """An ONNX graph builder that references tensors by name."""

    def __init__(self) -> None:
        self._fields = [_encode_field(2, "graph")]

    def input(self, name: str, dtype: DTypeLike, *shape: int | str) -> str:
        """Declare a graph input. Strings in ``shape`` name dynamic dimensions."""
        dims = (_encode_field(1 if isinstance(dim, int) else 2, dim) for dim in shape)
        tensor_type = _encode_field(
            1, _ELEMENT_TYPES[np.dtype(dtype).name]
        ) + _encode_field(2, _encode_field(1, *dims))
        self._fields.append(
            _encode_field(
                11,
                _encode_field(1, name)
                + _encode_field(2, _encode_field(1, tensor_type)),
            )
        )
        return name

    def _constant(self, array: np.ndarray) -> str:
        name = f"constant_{len(self._fields)}"
        header = _encode_field(1, *array.shape) + _encode_field(
            2, _ELEMENT_TYPES[array.dtype.name]
        )
        self._fields.append(
            _encode_field(
                5, header + _encode_field(8, name) + _encode_field(9, array.tobytes())
            )
        )
        return name

    def apply(
        self, operator: str, *inputs: str | ArrayLike, **attributes: int | tuple
    ) -> str:
        """Add an operator node over named tensors or constant arrays and return its output name."""
        input_names = [
            operand if isinstance(operand, str) else self._constant(np.array(operand))
            for operand in inputs
        ]
        output_name = f"{operator}_{len(self._fields)}"
        node = (
            _encode_field(1, *input_names)
            + _encode_field(2, output_name)
            + _encode_field(3, output_name)
            + _encode_field(4, operator)
        )
        node += _encode_field(
            5, *(_encode_attribute(*item) for item in attributes.items())
        )
        self._fields.append(_encode_field(1, node))
        return output_name

    def function(
        self, *output_names: str
    ) -> Callable[[dict[str, np.ndarray]], list[np.ndarray]]:
        """Compile the graph into a function that maps named inputs to the requested outputs."""
        # Must be set before the import, or ONNX Runtime sends usage telemetry.
        os.environ.setdefault("ORT_DISABLE_TELEMETRY", "1")
        import onnxruntime

        graph = b"".join(self._fields) + _encode_field(
            12, *(_encode_field(1, name) for name in output_names)
        )
        model = (
            _encode_field(1, _FORMAT_VERSION)
            + _encode_field(7, graph)
            + _encode_field(8, _encode_field(2, _OPSET_VERSION))
        )
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model, options, ["CPUExecutionProvider"])
        return lambda inputs: session.run(output_names, inputs)
