"""A minimal SAS7BDAT writer for tests: 32-bit, little-endian, uncompressed,
one metadata page and as many data pages as the rows need.  It exists only
so that tests can feed the decoder files with known values."""

from __future__ import annotations

import struct

MAGIC = bytes(12) + bytes.fromhex("c2ea8160b31411cfbd92080009c7318c181f1011")
HEADER_SIZE = 1024
PAGE_SIZE = 4096
TEXT_START = 64  # names and formats start here inside the text subheader


def _number_bytes(value, width: int) -> bytes:
    raw = struct.pack("<d", float("nan") if value is None else float(value))
    return raw[8 - width:]


def _string_bytes(value, width: int) -> bytes:
    raw = value if isinstance(value, bytes) else (value or "").encode("utf-8")
    return raw[:width].ljust(width, b" ")


def sas7bdat_bytes(columns, rows, bad_magic: bool = False) -> bytes:
    """``columns``: (name, 'number' or 'string', width, format); ``rows``:
    tuples of values (None is a missing number or a blank string)."""
    n = len(columns)
    widths = [c[2] for c in columns]
    offsets = [sum(widths[:i]) for i in range(n)]
    row_length = sum(widths)

    text = bytearray()
    refs = []
    for name, _, _, fmt in columns:
        name_ref = (TEXT_START - 4 + len(text), len(name))
        text += name.encode("ascii")
        fmt_ref = (TEXT_START - 4 + len(text), len(fmt))
        text += fmt.encode("ascii")
        refs.append((name_ref, fmt_ref))
    while len(text) % 4:
        text += b"\x00"

    subs = []
    row_size = bytearray(480)
    row_size[0:4] = b"\xf7\xf7\xf7\xf7"
    struct.pack_into("<ii", row_size, 20, row_length, len(rows))
    struct.pack_into("<i", row_size, 36, n)
    subs.append(bytes(row_size))

    col_size = bytearray(12)
    col_size[0:4] = b"\xf6\xf6\xf6\xf6"
    struct.pack_into("<i", col_size, 4, n)
    subs.append(bytes(col_size))

    text_sub = bytearray(TEXT_START) + text
    text_sub[0:4] = b"\xfd\xff\xff\xff"
    struct.pack_into("<h", text_sub, 4, len(text_sub) - 4)
    subs.append(bytes(text_sub))

    names = bytearray(20 + 8 * n)
    names[0:4] = b"\xff\xff\xff\xff"
    for i, ((off, length), _) in enumerate(refs):
        struct.pack_into("<hhh", names, 12 + 8 * i, 0, off, length)
    subs.append(bytes(names))

    attrs = bytearray(20 + 12 * n)
    attrs[0:4] = b"\xfc\xff\xff\xff"
    for i, (_, kind, width, _) in enumerate(columns):
        struct.pack_into("<ii", attrs, 12 + 12 * i, offsets[i], width)
        attrs[22 + 12 * i] = 1 if kind == "number" else 2
    subs.append(bytes(attrs))

    for _, (off, length) in refs:
        fmt = bytearray(52)
        fmt[0:4] = b"\xfe\xfb\xff\xff"
        struct.pack_into("<hhh", fmt, 34, 0, off, length)
        subs.append(bytes(fmt))

    meta = bytearray(PAGE_SIZE)
    struct.pack_into("<hhh", meta, 16, 0, len(subs), len(subs))
    end = PAGE_SIZE
    for i, sub in enumerate(subs):
        end -= len(sub)
        meta[end:end + len(sub)] = sub
        struct.pack_into("<ii", meta, 24 + 12 * i, end, len(sub))

    per_page = (PAGE_SIZE - 24) // row_length
    pages = [bytes(meta)]
    for start in range(0, len(rows), per_page):
        chunk = rows[start:start + per_page]
        page = bytearray(PAGE_SIZE)
        struct.pack_into("<hhh", page, 16, 256, len(chunk), 0)
        for r, row in enumerate(chunk):
            base = 24 + r * row_length
            for i, (_, kind, width, _) in enumerate(columns):
                cell = _number_bytes(row[i], width) if kind == "number" else _string_bytes(row[i], width)
                page[base + offsets[i]:base + offsets[i] + width] = cell
        pages.append(bytes(page))

    header = bytearray(HEADER_SIZE)
    header[0:32] = MAGIC
    if bad_magic:
        header[14] ^= 0xFF
    header[37] = 0x01
    header[39] = ord("1")
    struct.pack_into("<iii", header, 196, HEADER_SIZE, PAGE_SIZE, len(pages))
    return bytes(header) + b"".join(pages)
