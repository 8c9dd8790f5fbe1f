"""Members of ZIP archives, read by byte ranges.

Only the end of the file and the central directory are read to list the members, ZIP64 records
included. A stored member's bytes lie in the archive as they are, so any range of it can be read
without extracting it.
"""

from __future__ import annotations

import struct
from typing import NamedTuple, Protocol

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
FULL32, FULL16, STORED = 0xFFFFFFFF, 0xFFFF, 0


class RandomAccess(Protocol):
    """A file that can be read at any position, as pyarrow's input files can."""

    def size(self) -> int: ...

    def read_at(self, nbytes: int, offset: int) -> bytes: ...


class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int


def read_directory(file: RandomAccess) -> list[Member]:
    """The members of the archive, in the order of its central directory."""
    size = file.size()
    tail_start = max(0, size - 22 - FULL16)
    tail = bytes(file.read_at(size - tail_start, tail_start))
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    length, start = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20 : at - 16] == LOCATOR64:
        (end64,) = struct.unpack_from("<Q", tail, at - 12)
        record = bytes(file.read_at(56, end64))
        if record[:4] != END64:
            raise ValueError("the ZIP64 end record is missing")
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, members, at = bytes(file.read_at(length, start)), [], 0
    while directory[at : at + 4] == ENTRY:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_length]
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        full, packed, header = _zip64_values(extra, full, packed, header)
        members.append(Member(name.decode("utf-8" if flags & 0x800 else "cp437"), method, full, header))
        at += 46 + name_length + extra_length + comment_length
    return members


def _zip64_values(extra: bytes, *values: int) -> tuple[int, ...]:
    """`values` with those that don't fit in 32 bits taken from the ZIP64 extra field, in order."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = extra[at + 4 : at + 4 + length]
        at += 4 + length
    found = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
    return tuple(next(found) if v == FULL32 else v for v in values)


def data_start(file: RandomAccess, member: Member) -> int:
    """Where the bytes of a stored member begin in the archive."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    header = bytes(file.read_at(30, member.header))
    if header[:4] != LOCAL:
        raise ValueError(f"{member.name} has no local header")
    name_length, extra_length = struct.unpack_from("<HH", header, 26)
    return member.header + 30 + name_length + extra_length
