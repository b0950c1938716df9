"""Where a video's work files live, and how object URIs and names are built."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed names of a video's work folders and output files.
AUDIO_DIR = "audio_temp"
IMAGE_DIR = "image_temp"
RESULT_DIR = "result_temp"
AUDIO_FILE = "audio_full.wav"
AUDIO_LEFT_FILE = "audio_full_left.wav"
AUDIO_RIGHT_FILE = "audio_full_right.wav"
FRAME_PREFIX = "image_split-"
TRANSCRIPT_FILE = "script_google.txt"
TEXT_PANEL_FILE = "text_panel_google.csv"
SENTENCE_PANEL_FILE = "google_sentence_panel.csv"
RESULT_PREFIX_FOLDER = "stt_results"

# An object URI: gs://, a bucket without '/', '/', and a non-empty object name.
OBJECT_URI_PATTERN = r"(?s)^gs://([^/]+)/(.+)\z"
# An uploaded object's base name: <stem>_<yyyyMMdd>_<HHmmss>_<8 lower-case hex>.
OBJECT_BASE_PATTERN = r"(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})\z"


def local_path(root: str) -> str:
    """``root`` as a path for ordinary file calls: ``file:`` is taken off, any other scheme is refused.

    Decoders and exports write with ordinary file calls, so their root must be a
    folder that every executor has mounted.
    """
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):", root)
    if scheme and scheme[1].lower() != "file":
        raise ValueError(f"{root} is no mounted folder; set spark.checkpoint.dir or the output root to one that all executors share")
    return re.sub(r"^/+", "/", root[len(scheme[0]) :]) if scheme else root


def plain_path(path: Column) -> Column:
    """A path as Spark lists it, without percent-encoding."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def input_path() -> Column:
    """The path of the file that a row was read from, without percent-encoding."""
    return plain_path(F.col("_metadata.file_path"))


def work_dir(root: str, video_id: Column) -> Column:
    """A video's work folder; the id is used verbatim as the folder name."""
    return F.concat(F.lit(root.rstrip("/") + "/"), video_id)


def audio_path(root: str, video_id: Column) -> Column:
    return F.concat(work_dir(root, video_id), F.lit(f"/{AUDIO_DIR}/{AUDIO_FILE}"))


def image_dir(root: str, video_id: Column) -> Column:
    return F.concat(work_dir(root, video_id), F.lit(f"/{IMAGE_DIR}"))


def result_file(root: str, video_id: Column, name: str) -> Column:
    return F.concat(work_dir(root, video_id), F.lit(f"/{RESULT_DIR}/{name}"))


def result_prefix(bucket_uri: str, batch_id: Column) -> Column:
    """Object prefix a batch's results are written under; null without a batch."""
    return F.when(batch_id.isNotNull(), F.concat(F.lit(bucket_uri.rstrip("/") + f"/{RESULT_PREFIX_FOLDER}/"), batch_id, F.lit("/")))


def sibling_file(path: Column, name: str) -> Column:
    """A file of the given name in the same folder as ``path``."""
    return F.concat(F.regexp_extract(path, r"(?s)^(.*/)", 1), F.lit(name))


def uri_valid(uri: Column) -> Column:
    return F.coalesce(uri.rlike(OBJECT_URI_PATTERN), F.lit(False))


def uri_bucket(uri: Column) -> Column:
    return F.when(uri_valid(uri), F.regexp_extract(uri, OBJECT_URI_PATTERN, 1))


def uri_object(uri: Column) -> Column:
    return F.when(uri_valid(uri), F.regexp_extract(uri, OBJECT_URI_PATTERN, 2))


def object_name_parts(uri: Column) -> dict[str, Column]:
    """Name, stem, UTC stamp, random tag and extension of an uploaded object URI."""
    name = F.substring_index(uri, "/", -1)
    has_dot = F.instr(name, ".") > 0
    base = F.when(has_dot, F.regexp_extract(name, r"(?s)^(.*)\.[^.]*\z", 1)).otherwise(name)
    ext = F.when(has_dot, F.substring_index(name, ".", -1))
    ok = base.rlike(OBJECT_BASE_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(base, OBJECT_BASE_PATTERN, i))

    d, t = part(2), part(3)
    stamp = F.try_make_timestamp(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 5, 2).cast("int"),
        F.substring(d, 7, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 3, 2).cast("int"),
        F.substring(t, 5, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return {"name": name, "stem": part(1), "stamp": stamp, "tag": part(4), "ext": ext}


def check_folder_name(video_id: str) -> str:
    """A video id usable as one folder name: not empty, no '/', not '.' or '..'.

    Ids are used verbatim as folder names, so anything else could reach
    outside the output root.
    """
    if not video_id or "/" in video_id or "\\" in video_id or video_id in (".", ".."):
        raise ValueError(f"video id {video_id!r} cannot be used as a folder name")
    return video_id
