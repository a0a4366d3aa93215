"""Read a single zip or 7z archive inside a task. Members are streamed one at a time and never extracted to disk."""

import io
import lzma
import os
import shutil
import struct
import subprocess
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

Members = Iterator[tuple[str, BinaryIO]]

_SEVEN_ZIP_SIGNATURE = b"7z\xbc\xaf\x27\x1c"
_READ_SIZE = 1 << 20

# Errors the codecs raise for truncated, corrupt or encrypted archives and unsupported compression methods.
CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)


class MissingCodecError(Exception):
    """The executor has no codec for this archive format. The archive itself may be valid."""


def list_verified_members(
    archive: BinaryIO, should_verify: Callable[[str], bool]
) -> list[str] | None:
    """Return member names in archive order, or None if the archive or a member matching `should_verify` is corrupt."""
    names = []
    try:
        for name, content in iter_members(archive):
            if should_verify(name):
                drain_member(content)
            names.append(name)
    except CORRUPT_ARCHIVE_ERRORS:
        return None
    return names


def read_members(
    archive: BinaryIO, names: list[str], should_read: Callable[[str], bool]
) -> Members:
    """Yield the members matching `should_read`, keeping only the last occurrence of a duplicate name.

    `names` must be the result of `list_verified_members` for this archive.
    """
    last_index_by_name = {name: index for index, name in enumerate(names)}
    for index, (name, content) in enumerate(iter_members(archive)):
        if should_read(name) and last_index_by_name[name] == index:
            yield name, content


def drain_member(content: BinaryIO) -> None:
    """Read a member to EOF to trigger checksum verification."""
    while content.read(_READ_SIZE):
        pass


def iter_members(archive: BinaryIO) -> Members:
    """Iterate over all members in archive order.

    `CORRUPT_ARCHIVE_ERRORS` may be raised at any point, including while a member is being read.
    """
    archive.seek(0)
    is_seven_zip = archive.read(len(_SEVEN_ZIP_SIGNATURE)) == _SEVEN_ZIP_SIGNATURE
    archive.seek(0)
    return (
        _iter_seven_zip_members(archive) if is_seven_zip else _iter_zip_members(archive)
    )


def _iter_zip_members(archive: BinaryIO) -> Members:
    with zipfile.ZipFile(archive) as zip_file:
        for member in zip_file.infolist():
            with zip_file.open(member) as content:
                yield member.filename, content


def _iter_seven_zip_members(archive: BinaryIO) -> Members:
    """Yield the members of a 7z archive by converting it to a tar stream with libarchive's bsdtar."""
    bsdtar_path = shutil.which("bsdtar")
    if bsdtar_path is None:
        raise MissingCodecError(
            "7z archives need the bsdtar program on the executors' PATH"
        )
    with _open_seekable_fd(archive) as archive_fd:
        command = [
            bsdtar_path,
            "--create",
            "--file",
            "-",
            "--format",
            "pax",
            "@/dev/stdin",
        ]
        with subprocess.Popen(
            command, stdin=archive_fd, stdout=subprocess.PIPE, stderr=subprocess.DEVNULL
        ) as process:
            with tarfile.open(fileobj=process.stdout, mode="r|") as tar_stream:
                for member in tar_stream:
                    if member.isfile():
                        yield member.name, tar_stream.extractfile(member)
            process.stdout.read()
        if process.returncode:
            raise tarfile.ReadError(f"bsdtar ended with status {process.returncode}")


@contextmanager
def _open_seekable_fd(archive: BinaryIO) -> Iterator[int]:
    """Yield a file descriptor at offset 0 of the archive that a subprocess can seek in, as the 7z format requires.

    For a file on a mounted filesystem, its descriptor is reused to avoid a copy. Other archives are copied into memory.
    """
    try:
        fd = archive.fileno()
    except io.UnsupportedOperation:
        fd = None
    if fd is None:
        with open(os.memfd_create("archive"), "w+b") as memory_file:
            shutil.copyfileobj(archive, memory_file)
            memory_file.flush()
            os.lseek(memory_file.fileno(), 0, os.SEEK_SET)
            yield memory_file.fileno()
        return
    original_offset = os.lseek(fd, 0, os.SEEK_CUR)
    os.lseek(fd, 0, os.SEEK_SET)
    try:
        yield fd
    finally:
        os.lseek(fd, original_offset, os.SEEK_SET)
