"""Protobuf runtime for the feed schema: descriptor, message classes and row conversion.

Spark's own ``from_protobuf`` needs a JVM jar and a compiled descriptor file. This
module builds the descriptor in code from :mod:`feed_schema` so the Python
``protobuf`` runtime can parse blobs on executors; the conversion turns parsed
messages into Arrow arrays laid out exactly like :func:`feed_schema.spark_type`.

Decoding rules:

* an unset optional field is ``None``; with ``fill_defaults`` an unset field of a
  *present* message reads its declared proto2 default (first enum value, ``0``,
  ``False`` or ``''`` when nothing is declared); absent messages stay ``None``;
* enums read as value names; a number the enum does not know reads as unset;
* unsigned 64-bit values of 2**63 or more do not fit a Spark long and read ``None``;
* repeated fields are lists (empty when unset).
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, compress
from operator import attrgetter, methodcaller

import numpy as np
import pyarrow as pa

from transit_lakehouse.functions import feed_schema as fs

_LONG_MAX = (1 << 63) - 1

_PROTO_TYPES = {
    "double": 1, "float": 2, "int64": 3, "uint64": 4, "int32": 5, "bool": 8,
    "string": 9, "message": 11, "bytes": 12, "uint32": 13, "enum": 14,
}
_PROTO_LABELS = {"optional": 1, "required": 2, "repeated": 3}

_SCALAR_DEFAULTS = {
    "string": "", "bytes": b"", "bool": False, "int32": 0, "int64": 0, "uint32": 0, "uint64": 0,
    "float": 0.0, "double": 0.0,
}


def _enum_type_name(qualified: str) -> str:
    return f".{fs.PACKAGE}.{qualified}"


def file_descriptor_proto():
    """A ``FileDescriptorProto`` for the feed, built from the field table."""
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto()
    fdp.name = "transit_realtime_feed.proto"
    fdp.package = fs.PACKAGE
    fdp.syntax = "proto2"
    messages = {}
    for name, fields in fs.MESSAGES.items():
        msg = fdp.message_type.add()
        msg.name = name
        messages[name] = msg
        for fname, number, label, ftype, type_name, default in fields:
            f = msg.field.add()
            f.name = fname
            f.number = number
            f.label = _PROTO_LABELS[label]
            f.type = _PROTO_TYPES[ftype]
            if ftype in ("message", "enum"):
                f.type_name = _enum_type_name(type_name) if ftype == "enum" else f".{fs.PACKAGE}.{type_name}"
            if default is not None and label != "repeated":
                f.default_value = str(default).lower() if isinstance(default, bool) else str(default)
        r = msg.extension_range.add()
        r.start, r.end = 1000, 2000
    for owner, ename, values in fs.ENUMS:
        target = messages[owner].enum_type.add() if owner else fdp.enum_type.add()
        target.name = ename
        for vname, vnum in values:
            v = target.value.add()
            v.name = vname
            v.number = vnum
    for owner, fname, label, ftype, type_name in fs.EXTENSIONS:
        ext = fdp.extension.add()
        ext.name = fname
        ext.number = fs.EXTENSION_NUMBER
        ext.label = _PROTO_LABELS[label]
        ext.type = _PROTO_TYPES[ftype]
        ext.type_name = f".{fs.PACKAGE}.{type_name}"
        ext.extendee = f".{fs.PACKAGE}.{owner}"
    return fdp


@lru_cache(maxsize=1)
def _pool_and_classes():
    from google.protobuf import descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    fd = pool.Add(file_descriptor_proto())
    file_desc = pool.FindFileByName(fd.name) if not hasattr(fd, "message_types_by_name") else fd
    classes = {name: message_factory.GetMessageClass(file_desc.message_types_by_name[name]) for name in fs.MESSAGES}
    extensions = {(owner, fname): file_desc.extensions_by_name[fname] for owner, fname, *_ in fs.EXTENSIONS}
    return pool, classes, extensions


def message_class(name: str = fs.ROOT):
    """The generated message class of a feed message, for parsing or building blobs."""
    return _pool_and_classes()[1][name]


def extension(owner: str, name: str):
    """The extension field descriptor, to read or set ``msg.Extensions[...]``."""
    return _pool_and_classes()[2][(owner, name)]


def enum_number(qualified: str, value_name: str) -> int:
    return dict(fs.enum_values(qualified))[value_name]


#: Unsigned types widen, so that every value of their range fits.
_ARROW_TYPES = {
    "string": pa.string(), "bytes": pa.binary(), "bool": pa.bool_(), "int32": pa.int32(), "int64": pa.int64(),
    "uint32": pa.int64(), "uint64": pa.int64(), "float": pa.float32(), "double": pa.float64(), "enum": pa.string(),
}


def _scalar_builder(ftype: str, type_name: str | None):
    """A function turning the values of a scalar field into an array."""
    dtype = _ARROW_TYPES[ftype]
    if ftype == "enum":
        names = dict((num, nm) for nm, num in fs.enum_values(type_name))
        return lambda values: pa.array([names.get(v) for v in values], dtype)
    if ftype == "string":  # proto2 parsers let text pass that isn't UTF-8, and return its bytes
        return lambda values: pa.array(
            [v if v.__class__ is str else v.decode("utf-8", "replace") for v in values], dtype)
    if ftype == "uint64":
        return lambda values: pa.array([v if v <= _LONG_MAX else None for v in values], dtype)
    return lambda values: pa.array(values, dtype)


def _default_for(ftype, type_name, default):
    if default is not None:
        return default
    if ftype == "enum":
        return fs.enum_values(type_name)[0][0]
    return _SCALAR_DEFAULTS[ftype]


def spread(values: pa.Array, present: list[bool]) -> pa.Array:
    """``values`` in order at the places where ``present`` is true, and NULL at the others."""
    if len(values) == len(present):
        return values
    if not len(values):
        return pa.nulls(len(present), values.type)
    here = np.array(present, dtype=bool)
    return values.take(pa.array(np.cumsum(here) - 1, mask=~here))


@lru_cache(maxsize=64)
def converter(message: str = fs.ROOT, extensions: bool = False, fill_defaults: bool = False, keep=None):
    """A function turning a list of parsed messages into a struct array shaped like ``spark_type``.

    It reads one field of all messages after the other, so most of the work is done per field instead of
    per message, and fields of absent messages cost nothing. ``keep`` (a :func:`feed_schema.keep_tree`)
    limits conversion to those fields; the others are never touched.
    """
    ext_desc = _pool_and_classes()[2]
    plan = []
    for fname, num, label, ftype, type_name, default in fs.message_fields(message, extensions, keep):
        if num == fs.EXTENSION_NUMBER:
            ext = ext_desc[(message, fname)]
            has, get = methodcaller("HasExtension", ext), lambda msg, ext=ext: msg.Extensions[ext]
        else:
            has, get = methodcaller("HasField", fname), attrgetter(fname)
        unset = None
        if ftype == "message":
            build, fill = converter(type_name, extensions, fill_defaults, fs.subtree(keep, fname)), None
        else:
            build = _scalar_builder(ftype, type_name)
            fill = _default_for(ftype, type_name, default) if fill_defaults else None
            unset = get(message_class(message)()) if label == "optional" else None
        # Messages are checked before, so a required field is always set.
        plan.append((fname, label == "repeated", None if label == "required" else has, get, unset, build, fill))

    def convert(msgs: list) -> pa.StructArray:
        columns = []
        for _, repeated, has, get, unset, build, fill in plan:
            if repeated:
                lists = list(map(get, msgs))
                values = build(list(chain.from_iterable(lists)))
                ends = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, values, type=pa.list_(pa.field("element", values.type))))
            elif has is None:
                columns.append(build(list(map(get, msgs))))
            else:
                if unset is not None and msgs and has(msgs[0]):
                    # Probably set in most messages: only where the value tells nothing is it worth asking.
                    values = list(map(get, msgs))
                    present = [v != unset or has(msg) for v, msg in zip(values, msgs)]
                    values = list(compress(values, present))
                else:
                    present = list(map(has, msgs))
                    values = list(map(get, compress(msgs, present)))
                column = spread(build(values), present)
                columns.append(column if fill is None else column.fill_null(fill))
        return pa.StructArray.from_arrays(columns, names=[fname for fname, *_ in plan])

    return convert


def parse_message(blob: bytes | None):
    """Parse one blob. Returns ``(status, message)``.

    status is ``'null'``, ``'empty'``, ``'unparsable'``, ``'incomplete'`` (a required field
    is missing at any depth) or ``'ok'``; there is a message for ``'ok'`` only.
    """
    if blob is None:
        return "null", None
    if len(blob) == 0:
        return "empty", None
    msg = message_class()()
    try:
        msg.ParseFromString(blob)
    except Exception:
        return "unparsable", None
    return ("ok", msg) if msg.IsInitialized() else ("incomplete", None)


def parse(blob: bytes | None, extensions: bool = False, fill_defaults: bool = False, keep=None):
    """One blob as ``(status, value)``: the status of :func:`parse_message` and the message as a dict."""
    status, msg = parse_message(blob)
    return status, None if msg is None else converter(fs.ROOT, extensions, fill_defaults, keep)([msg])[0].as_py()
