"""Unoptimized single-machine reference implementations that share no code with the library."""

import io
import math
import zipfile
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np


def is_scanned(path: str, content: bytes) -> bool:
    return (
        bool(content)
        and path.endswith(".jpg")
        and not any(name[:1] in "_." for name in path.split("/"))
    )


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    return pixels[:, :, [0, 0, 0] if pixels.shape[2] == 1 else [0, 1, 2]]


def image_struct_to_rgb(image: dict | None) -> np.ndarray | None:
    """Convert an image struct to RGB pixels, or return None if it is invalid."""
    if not image or any(
        image[name] is None for name in ("height", "width", "nchannels", "data")
    ):
        return None
    shape = image["height"], image["width"], image["nchannels"]
    if (
        min(shape) < 1
        or shape[2] not in (1, 3, 4)
        or len(image["data"]) != math.prod(shape)
    ):
        return None
    return np.frombuffer(image["data"], np.uint8).reshape(shape)[
        :, :, [0, 0, 0] if shape[2] == 1 else [2, 1, 0]
    ]


def _cubic(x: float) -> float:
    x = abs(x)
    return (
        1.5 * x**3 - 2.5 * x**2 + 1
        if x < 1
        else -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0.0
    )


@cache
def _integer_weights(n_inputs: int, n_outputs: int) -> np.ndarray:
    scale, rows = n_inputs / n_outputs, []
    for i in range(n_outputs):
        weights = [
            _cubic((j + 0.5 - (i + 0.5) * scale) / max(scale, 1))
            for j in range(n_inputs)
        ]
        total = sum(weights)
        rows.append(
            [
                int(math.copysign(math.floor(abs(w) / total * 2**22 + 0.5), w))
                for w in weights
            ]
        )
    return np.array(rows)


def resize(rgb: np.ndarray, height: int = 224, width: int = 224) -> np.ndarray:
    def round_and_clip(sums: np.ndarray) -> np.ndarray:
        return np.clip((sums + 2**21) >> 22, 0, 255)

    horizontal_pass = round_and_clip(
        np.einsum(
            "ox,yxc->yoc", _integer_weights(rgb.shape[1], width), rgb.astype(np.int64)
        )
    )
    return round_and_clip(
        np.einsum(
            "oy,yxc->oxc", _integer_weights(rgb.shape[0], height), horizontal_pass
        )
    ).astype(np.uint8)


def load_layers(rows: list[dict]) -> list[dict]:
    ordered = sorted(rows, key=lambda row: row["layer_no"])
    return [
        row | {"weights": np.array(row["weights"]), "bias": np.array(row["bias"])}
        for row in ordered
    ]


def forward(layers: list[dict], rgb: np.ndarray) -> dict[str, np.ndarray]:
    """Run a forward pass and return each layer's flattened output, keyed by layer name."""
    values, outputs = resize(rgb) / 127.5 - 1, {}
    for layer in layers:
        k, shape = layer["kernel"], (layer["in_channels"], layer["out_channels"])
        if layer["kind"] == "conv":
            weights = layer["weights"].reshape(k, k, *shape)
            values = layer["bias"] + sum(
                values[a::k, b::k] @ weights[a, b] for a in range(k) for b in range(k)
            )
        elif layer["kind"] == "pool":
            values = values.mean(axis=(0, 1))
        else:
            values = layer["bias"] + values @ layer["weights"].reshape(shape)
        if layer["activation"] == "relu6":
            values = np.minimum(np.maximum(values, 0), 6)
        elif layer["activation"] == "softmax":
            values = np.exp(values) / np.exp(values).sum()
        outputs[layer["layer_name"]] = values.ravel()
    return outputs


def filter_valid_rows(rows: list[dict], vector_col: str, dim: int) -> list[dict]:
    def is_valid_vector(values) -> bool:
        return (
            values is not None
            and len(values) == dim
            and None not in values
            and np.isfinite(values).all()
        )

    return [row for row in rows if is_valid_vector(row[vector_col])]


@dataclass
class ReferencePCA:
    """Standardize a matrix and compute all its principal components by singular value decomposition."""

    matrix: np.ndarray

    def __post_init__(self):
        self.varying = np.ptp(self.matrix, axis=0) > 0
        self.standardized = self.standardize(self.matrix)
        _, singular_values, components = np.linalg.svd(
            self.standardized, full_matrices=False
        )
        n_missing = self.matrix.shape[1] - len(components)
        eigenvalues = np.pad(
            singular_values**2 / (len(self.matrix) - 1), (0, n_missing)
        )
        self.eigenvalues = np.where(eigenvalues < 1e-9, 0, eigenvalues)
        sign_normalized = [
            row * np.sign(row[np.abs(row).round(10).argmax()]) for row in components
        ]
        self.components = (
            np.pad(sign_normalized, ((0, n_missing), (0, 0)))
            * (self.eigenvalues > 0)[:, None]
        )

    def standardize(self, matrix: np.ndarray) -> np.ndarray:
        std = np.where(self.varying, self.matrix.std(axis=0, ddof=1), np.inf)
        return (matrix - self.matrix.mean(axis=0)) / std

    def scores(self, matrix: np.ndarray, n_components: int = 50) -> np.ndarray:
        return self.standardize(matrix) @ self.components[:n_components].T

    def explained_pct(self, n_components: int = 50) -> float:
        return 100 * self.eigenvalues[:n_components].sum() / self.eigenvalues.sum()


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])


def predict_nearest_centroid(
    training: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    classes = np.unique(labels)
    return classes[
        pairwise_distances(
            test,
            np.array([training[labels == label].mean(axis=0) for label in classes]),
        ).argmin(axis=1)
    ]


def audit_members(content: bytes) -> list[tuple[str, str, bytes]] | None:
    """Return (name, status, content) for each file in a ZIP archive, or None if the archive is unreadable."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    members = []
    for entry in zip_file.infolist():
        name = entry.filename
        if entry.is_dir():
            continue
        if name.startswith("/") or ".." in name.split("/"):
            members.append((name, "unsafe", b""))
        elif not name.startswith(("scaled/", "originals/")):
            members.append((name, "outside", b""))
        else:
            try:
                members.append((name, "good", zip_file.read(entry)))
            except (zipfile.BadZipFile, zlib.error):
                members.append((name, "damaged", b""))
    return members


def unpack_archives(archives: list[dict]) -> dict[str, tuple[str, bytes]]:
    """Map each staged path to its source archive and content, with newer archives overwriting older ones."""
    staged_files = {}
    for archive in sorted(
        archives, key=lambda row: (row["modification_time"], row["path"].encode())
    ):
        members = audit_members(archive["content"]) or []
        staged_files |= {
            name: (archive["path"], data)
            for name, status, data in members
            if status == "good"
        }
    return staged_files


def get_latest_uploads(uploads: list[dict]) -> dict[str, dict]:
    ordered = sorted(
        uploads, key=lambda row: (row["modification_time"], row["upload_id"])
    )
    return {row["path"]: row for row in ordered if row["content"] is not None}
