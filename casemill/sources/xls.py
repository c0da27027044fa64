"""Read cell values from a binary Excel 97-2003 workbook, following the MS-CFB and MS-XLS specifications."""

import io
import struct
from collections.abc import Iterator, Sequence

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

# Record types of the workbook stream.
_FORMULA = 0x0006
_EOF = 0x000A
_FILE_PASS = 0x002F
_CONTINUE = 0x003C
_BOUND_SHEET = 0x0085
_MUL_RK = 0x00BD
_SST = 0x00FC
_LABEL_SST = 0x00FD
_NUMBER = 0x0203
_LABEL = 0x0204
_BOOL_ERR = 0x0205
_STRING = 0x0207
_RK = 0x027E
_BOF = 0x0809

# Display text for each Excel error code.
_ERROR_CODES = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
    42: "#N/A",
}


class XlsWorkbook:
    def __init__(self, content: bytes):
        self._stream = _read_workbook_stream(content)
        self._offsets = []
        self.sheet_names = []
        self._shared = []
        for record_type, record in _iter_records(self._stream, 0):
            if record_type == _FILE_PASS:
                raise ValueError("The workbook is encrypted")
            if record_type == _BOUND_SHEET:
                offset, sheet_type, length = record.unpack("<IxBB")
                if sheet_type == 0:
                    self._offsets.append(offset)
                    self.sheet_names.append(record.text(length))
            elif record_type == _SST:
                self._shared = [record.text() for _ in range(*record.unpack("<4xI"))]

    def cells(self, sheet_idx: int) -> Iterator[tuple[int, int, str]]:
        """Yield (row, column, text) for each stored cell. Formula cells yield their cached result."""
        last_position = None
        for record_type, record in _iter_records(
            self._stream, self._offsets[sheet_idx]
        ):
            if record_type == _STRING:
                yield *last_position, record.text()
            elif record_type in (
                _LABEL_SST,
                _LABEL,
                _NUMBER,
                _RK,
                _MUL_RK,
                _BOOL_ERR,
                _FORMULA,
            ):
                row, first_column = last_position = record.unpack("<HH")
                for column, text in enumerate(
                    self._values(record_type, record), first_column
                ):
                    yield row, column, text

    def _values(self, record_type: int, record: "_Record") -> list[str]:
        """Decode the values of a cell record. Each value is preceded by a two-byte format index."""
        if record_type in (_RK, _MUL_RK):
            data = record.rest()
            return [
                _decode_rk_number(rk)
                for (rk,) in struct.iter_unpack("<2xi", data[: len(data) // 6 * 6])
            ]
        record.unpack("2x")
        if record_type == _LABEL_SST:
            return [self._shared[record.unpack("<I")[0]]]
        if record_type == _LABEL:
            return [record.text()]
        data = record.rest()
        if record_type == _BOOL_ERR:
            return [_ERROR_CODES[data[0]] if data[1] else str(data[0])]
        if record_type == _FORMULA and data[6:8] == b"\xff\xff":
            # Non-numeric result: 1 is a boolean and 2 an error; text follows in a separate STRING record.
            return {1: [str(data[2])], 2: [_ERROR_CODES.get(data[2], "")]}.get(
                data[0], []
            )
        return [_format_number(*struct.unpack_from("<d", data))]


class _Record:
    """Sequential reader over a record and its CONTINUE records."""

    def __init__(self, chunks: Sequence[bytes]):
        self._pieces = map(io.BytesIO, chunks)
        self._piece = next(self._pieces)

    def rest(self) -> bytes:
        return self._piece.read()

    def unpack(self, fmt: str) -> tuple:
        size = struct.calcsize(fmt)
        data = self._piece.read(size)
        while len(data) < size:
            self._piece = next(self._pieces)
            data += self._piece.read(size - len(data))
        return struct.unpack(fmt, data)

    def text(self, length: int | None = None) -> str:
        """Read a string. Each record it spans has its own flag for one-byte or two-byte characters."""
        length, flags = (
            self.unpack("<HB") if length is None else (length, *self.unpack("<B"))
        )
        formatting_size = 4 * self.unpack("<H")[0] if flags & 8 else 0
        phonetic_size = self.unpack("<I")[0] if flags & 4 else 0
        utf16_bytes = b""
        while True:
            remaining_chars = length - len(utf16_bytes) // 2
            if flags & 1:
                utf16_bytes += self._piece.read(2 * remaining_chars)
            else:
                utf16_bytes += (
                    self._piece.read(remaining_chars)
                    .decode("latin-1")
                    .encode("utf-16-le")
                )
            if len(utf16_bytes) == 2 * length:
                self.unpack(f"{formatting_size + phonetic_size}x")
                return utf16_bytes.decode("utf-16-le")
            (flags,) = self.unpack("<B")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, _Record]]:
    """Yield the records of the substream at `offset`, skipping nested substreams such as charts."""
    record_type, chunks, depth = None, [], 0
    while record_type != _EOF or depth > 0:
        next_type, size = struct.unpack_from("<HH", stream, offset)
        if next_type != _CONTINUE:
            if depth == 1:
                yield record_type, _Record(chunks)
            record_type, chunks = next_type, []
            depth += (record_type == _BOF) - (record_type == _EOF)
        chunks.append(stream[offset + 4 : offset + 4 + size])
        offset += 4 + size


def _decode_rk_number(rk: int) -> str:
    """Decode an RK number: a 30-bit integer or the high 30 bits of a double, optionally scaled by 100."""
    value = rk >> 2 if rk & 2 else struct.unpack("<d", struct.pack("<4xi", rk & ~3))[0]
    return _format_number(value / 100 if rk & 1 else value)


def _format_number(value: float) -> str:
    return repr(value).removesuffix(".0")


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the Workbook stream from a compound file by following its sector chains."""
    sector_size = 1 << struct.unpack_from("<H", content, 30)[0]
    directory_start, mini_stream_cutoff, mini_fat_start, difat_sector, difat_count = (
        struct.unpack_from("<i4xii4xii", content, 48)
    )
    sectors = _split(content[sector_size:], sector_size)
    difat = _unpack_int32s(content[76:512])
    for _ in range(min(difat_count, len(sectors))):
        *fat_sector_ids, difat_sector = _unpack_int32s(sectors[difat_sector])
        difat += fat_sector_ids
    fat = _unpack_int32s(
        b"".join(sectors[sector_id] for sector_id in difat if sector_id >= 0)
    )

    directory = _read_sector_chain(sectors, fat, directory_start)
    root, *entries = struct.iter_unpack("<64s52xiI4x", directory)
    stream_name = "Workbook\0".encode("utf-16-le").lower()
    _, start, length = next(
        entry for entry in entries if entry[0].lower().startswith(stream_name)
    )
    if length < mini_stream_cutoff:
        mini_fat = _unpack_int32s(_read_sector_chain(sectors, fat, mini_fat_start))
        sectors, fat = _split(_read_sector_chain(sectors, fat, root[1]), 64), mini_fat
    return _read_sector_chain(sectors, fat, start)[:length]


def _read_sector_chain(
    sectors: Sequence[bytes], fat: Sequence[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id >= 0:
        if len(chunks) == len(sectors):
            raise ValueError("The sectors form a circle")
        chunks.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(chunks)


def _split(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _unpack_int32s(data: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<i", data)]
