"""Helpers for building and reading synthetic images, archives and directory trees."""

import io
import struct
import warnings
import zipfile
import zlib
from pathlib import Path

import numpy as np

PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def random_image(
    seed: int, height: int = 9, width: int = 7, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(pixels: np.ndarray) -> bytes:
    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        8 * pixels.itemsize,
        PNG_COLOUR_TYPES[channels],
        0,
        0,
        0,
    )
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    return (
        b"\x89PNG\r\n\x1a\n"
        + png_chunk(b"IHDR", header)
        + png_chunk(b"IDAT", data)
        + png_chunk(b"IEND", b"")
    )


def encode_bmp(pixels: np.ndarray) -> bytes:
    height, width, _ = pixels.shape
    data = b"".join(
        row[:, ::-1].tobytes() + b"\0" * (width % 4) for row in pixels[::-1]
    )
    info_header = struct.pack(
        "<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(data), 0, 0, 0, 0
    )
    return b"BM" + struct.pack("<IHHI", 54 + len(data), 0, 0, 54) + info_header + data


def _read_java_image(spark, content: bytes):
    return spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(content)
    )


def encode_jpeg(spark, pixels: np.ndarray) -> bytes:
    encoded = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.javax.imageio.ImageIO.write(
        _read_java_image(spark, encode_png(pixels)), "jpeg", encoded
    )
    return bytes(encoded.toByteArray())


def decode(spark, content: bytes) -> np.ndarray | None:
    """Decode a standard image to greyscale, RGB or RGBA with Java ImageIO; return None if truncated or unrecognized."""
    is_complete = (
        (content.startswith(b"\xff\xd8\xff") and content.endswith(b"\xff\xd9"))
        or (
            content.startswith(b"\x89PNG") and content.endswith(png_chunk(b"IEND", b""))
        )
        or content.startswith(b"BM" + struct.pack("<I", len(content)))
    )
    if not is_complete:
        return None
    image = _read_java_image(spark, content)
    data = np.frombuffer(image.getRaster().getDataBuffer().getData(), np.uint8)
    return data.reshape(image.getHeight(), image.getWidth(), -1)[:, :, ::-1]


def archive(
    members: list[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as zip_file:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in members:
            zip_file.writestr(name, data)
    return buffer.getvalue()


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        file.relative_to(root).as_posix(): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }
