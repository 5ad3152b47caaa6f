"""Output directory layout for a run."""

from __future__ import annotations

from dataclasses import dataclass

from pixelfold import storage


@dataclass(frozen=True)
class Outputs:
    """Standard output paths under a root directory."""

    root: str

    @property
    def features(self) -> str:
        return storage.join(self.root, "Results")

    @property
    def reduced(self) -> str:
        return storage.join(self.root, "Results_PCA")

    @property
    def csv(self) -> str:
        return storage.join(self.root, "Results_CSV")

    @property
    def predictions(self) -> str:
        return storage.join(self.root, "Predictions")

    @property
    def manifest(self) -> str:
        return storage.join(self.root, "Manifest")

    @property
    def progress(self) -> str:
        return storage.join(self.root, "Progress")

    @property
    def source_versions(self) -> str:
        return storage.join(self.root, "Source_Versions")

    @property
    def sample(self) -> str:
        return storage.join(self.root, "Sample.txt")

    @property
    def comparison(self) -> str:
        return storage.join(self.root, "Comparison")

    def model(self, name: str) -> str:
        return storage.join(self.root, "Models", f"{name}.npz")

    def quarantine(self, name: str) -> str:
        return storage.join(self.root, "Quarantine", name)

    def under(self, name: str) -> Outputs:
        """Return the same layout rooted at a subdirectory, e.g. for a second split."""
        return Outputs(storage.join(self.root, name))
