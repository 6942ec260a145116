"""Fallback JSON parser for documents that exceed Spark's parser limits, run on Arrow batches.

Number literals and key order are preserved. A duplicate key keeps the position of its first
occurrence and the value of its last.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_STRUCTURE = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|NaN|Infinity', re.DOTALL)
_MAX_DECODE_DEPTH = 64
_BATCH_ELEMENTS = 10_000


class _JsonValue(NamedTuple):
    kind: str
    text: str | None


def parse_documents(texts: pa.Array, shape: pa.DataType) -> pa.Array:
    """Parse each JSON string as described in `json_values.with_parsed_json`."""
    parsed = [
        _parse(text.as_py(), shape)
        for text in texts.drop_null().cast(pa.large_binary())
    ]
    is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    return pa.concat_arrays([pa.nulls(1, shape), *parsed]).take(
        is_not_null.cumsum() * is_not_null
    )


def _parse(encoded: bytes, shape: pa.DataType) -> pa.Array:
    try:
        text = encoded.decode()
        try:
            if pa.types.is_list(shape):
                return _parse_array(text, shape)
            return pa.array(
                [_project_to_schema(_build_decoder().decode(text), shape)], shape
            )
        except RecursionError:
            return pa.array([_project_to_schema(_decode_deep(text), shape)], shape)
    except (json.JSONDecodeError, UnicodeDecodeError):
        return pa.nulls(1, shape)


def _raise_decode_error(text: str) -> None:
    raise json.JSONDecodeError("Not JSON", text, 0)


def _build_decoder(
    parse_constant: Callable[[str], object] = _raise_decode_error,
) -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=lambda text: _JsonValue("integer", "0" if text == "-0" else text),
        parse_float=partial(_JsonValue, "real"),
        parse_constant=parse_constant,
    )


def _parse_array(text: str, shape: pa.ListType) -> pa.Array:
    """Parse a JSON array in batches, holding only one batch as Python objects at a time."""
    element_type = shape.value_type
    rows = (
        _project_to_schema(value, element_type) for value in _iter_array_elements(text)
    )
    chunks = [pa.array(batch, element_type) for batch in batched(rows, _BATCH_ELEMENTS)]
    values = pa.chunked_array(chunks, element_type).combine_chunks()
    return pa.ListArray.from_arrays([0, len(values)], values, shape)


def _iter_array_elements(text: str) -> Iterator[object]:
    decoder = _build_decoder()
    pos = _WHITESPACE.match(text).end()
    separator = "["
    if re.fullmatch(
        rf"{_WHITESPACE.pattern}\[{_WHITESPACE.pattern}\]{_WHITESPACE.pattern}", text
    ):
        return
    while text.startswith(separator, pos):
        value, end = decoder.raw_decode(text, _WHITESPACE.match(text, pos + 1).end())
        pos = _WHITESPACE.match(text, end).end()
        separator = ","
        yield value
    if separator == "[" or not (
        text.startswith("]", pos) and _WHITESPACE.fullmatch(text, pos + 1)
    ):
        _raise_decode_error(text)


def _decode_deep(text: str) -> object:
    """Decode arbitrarily nested JSON in layers of at most `_MAX_DECODE_DEPTH` levels.

    Each inner layer is validated separately and replaced by a `NaN` placeholder in its parent.
    """
    layers = [[]]
    nested_values = []
    starts = []
    depth = 0
    offset = 0
    for token in _STRUCTURE.finditer(text):
        char = text[token.start()]
        if char in "[{":
            if depth > 0 and depth % _MAX_DECODE_DEPTH == 0:
                layers[-1] += text[offset : token.start()], " NaN "
                layers.append([])
                starts.append(offset := token.start())
            depth += 1
        elif char in "]}":
            depth -= 1
            if depth > 0 and depth % _MAX_DECODE_DEPTH == 0:
                _build_decoder(str).decode(
                    "".join(layers.pop()) + text[offset : token.end()]
                )
                start, offset = starts.pop(), token.end()
                if not starts:
                    nested_values.append(_JsonValue("nested", text[start:offset]))
        elif char != '"':
            _raise_decode_error(text)
    if starts:
        _raise_decode_error(text)
    nested_iter = iter(nested_values)
    return _build_decoder(lambda _: next(nested_iter)).decode(
        "".join(layers[0]) + text[offset:]
    )


def _project_to_schema(value: object, shape: pa.DataType) -> object:
    if pa.types.is_struct(shape) and shape.field(0).type == pa.string():
        return _to_value_struct(value)
    if pa.types.is_list(shape):
        return (
            [_project_to_schema(x, shape.value_type) for x in value]
            if isinstance(value, list)
            else None
        )
    if not isinstance(value, dict):
        return None
    if pa.types.is_map(shape):
        return list(
            {
                _encode_utf8(k): _project_to_schema(v, shape.item_type)
                for k, v in value.items()
            }.items()
        )
    return {
        f.name: _project_to_schema(value[f.name], f.type)
        for f in shape
        if f.name in value
    }


def _to_value_struct(value: object) -> tuple:
    if isinstance(value, _JsonValue):
        return value
    if isinstance(value, str):
        return "string", _encode_utf8(value)
    kind = {bool: "boolean", list: "array", dict: "object"}.get(type(value))
    return (kind, _encode_utf8(_serialize_json(value))) if kind else ("null", None)


def _serialize_json(value: object) -> str:
    if isinstance(value, _JsonValue):
        return value.text
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_serialize_json(k)}:{_serialize_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates with `?` to match Spark."""
    return text.encode(errors="replace")
