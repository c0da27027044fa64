"""A buffer that spills to the executor's local disk while a task decodes a large file."""

import struct
from contextlib import AbstractContextManager
from tempfile import SpooledTemporaryFile

_BYTES_IN_MEMORY = 1 << 20
_INDEX_ENTRY = struct.Struct("<QQ")


class SpillBuffer(AbstractContextManager):
    """A list of byte strings that spills to anonymous temporary files when large. Add all items before reading any."""

    def __init__(self):
        self._items = SpooledTemporaryFile(_BYTES_IN_MEMORY)
        self._places = SpooledTemporaryFile(_BYTES_IN_MEMORY)
        self._count = self._size = 0

    def add(self, item: bytes) -> int:
        """Append an item and return its index."""
        self._places.write(_INDEX_ENTRY.pack(self._size, len(item)))
        self._size += self._items.write(item)
        self._count += 1
        return self._count - 1

    def __getitem__(self, number: int) -> bytes:
        self._places.seek(range(self._count)[number] * _INDEX_ENTRY.size)
        offset, length = _INDEX_ENTRY.unpack(self._places.read(_INDEX_ENTRY.size))
        self._items.seek(offset)
        return self._items.read(length)

    def __exit__(self, *error) -> None:
        self._items.close()
        self._places.close()
