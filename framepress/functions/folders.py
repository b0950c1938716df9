"""Making the work folders of many videos at once below one output root."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress


@contextmanager
def folder_maker(root: str) -> Iterator[Callable[[str, str], str]]:
    """A function that makes ``<root>/<video_id>/<name>`` where it is missing, and returns it.

    Tasks that make folders in the same one wait for each other, the longer the more it holds.
    A new video's folder is therefore made in a folder of this task's own and moved into ``root``.
    """
    own = f"{root}/.new-{uuid.uuid4().hex}"

    def make(video_id: str, name: str) -> str:
        video = f"{root}/{video_id}"
        if not os.path.isdir(video):
            with suppress(OSError):  # another task was first, or the folder cannot be made: the next step tells
                os.makedirs(f"{own}/{video_id}/{name}")
                os.rename(f"{own}/{video_id}", video)
        os.makedirs(f"{video}/{name}", exist_ok=True)
        return f"{video}/{name}"

    try:
        yield make
    finally:
        shutil.rmtree(own, ignore_errors=True)
