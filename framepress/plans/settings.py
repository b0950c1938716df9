"""Deployment settings of a collection, with the defaults of the standard layout."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    # Folder holding one work folder per video.
    output_root: str = "/mnt/vidwork/out"
    # Object-store bucket the audio and recognition results go to.
    bucket_uri: str = "gs://vidprep-stt-staging"


DEFAULT_LAYOUT = Layout()
