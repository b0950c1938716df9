"""Recognition results that a collection already holds, found again for its videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framepress.functions.errors import error_text
from framepress.functions.paths import (
    FRAME_PREFIX,
    IMAGE_DIR,
    SENTENCE_PANEL_FILE,
    TEXT_PANEL_FILE,
    TRANSCRIPT_FILE,
    audio_path,
    image_dir,
    result_file,
)
from framepress.functions.text import strip_ws
from framepress.operators import transcripts as TR
from framepress.operators.operations import latest_snapshots, operation_state, stored_uri, transcript_source
from framepress.operators.status import FRAME_PATH_PATTERN, RUNNABLE, artifact_inventory

# Frames are named by their number in the source video, which runs at this many frames per second.
SOURCE_FRAME_RATE = 30
# Words are looked up by stretches of a video this many seconds long; longer words by stretches WIDER times as long, and so on.
STRETCH_SECONDS = 8.0
WIDER = 8


def results_at_hand(videos: DataFrame, batches: DataFrame, polls: DataFrame, stored: DataFrame, late: DataFrame) -> DataFrame:
    """The recognition result of each video whose batch operation finished and answered its audio without error.

    Columns are ``video_id``, transcript ``source``, ``result_uri``, ``is_late`` (the file
    is in ``late`` only) and ``norm``, the normalised result; null where the file is in
    neither table. Polls and files that no video needs are dropped before any grouping.
    """
    ours = videos.where(F.col("transcription_batch_id").isNotNull() & F.col("gcs_uri").isNotNull())
    asked = ours.select("video_id", "gcs_uri", F.col("transcription_batch_id").alias("batch_id")).join(
        batches.select("batch_id", "operation_name"), "batch_id"
    )
    latest = latest_snapshots(polls.join(asked.select("operation_name"), "operation_name", "left_semi"))
    finished = latest.where(operation_state(F.col("error"), F.col("done")) == "done")
    entries = finished.select("operation_name", F.posexplode("file_results").alias("pos", "entry"))
    entries = entries.where(F.coalesce(F.col("entry.error.code"), F.lit(0)) == 0)
    entries = entries.groupBy("operation_name", F.col("entry.audio_uri").alias("gcs_uri")).agg(F.min_by("entry", "pos").alias("entry"))
    source = transcript_source(F.col("entry"))
    inline = F.when(source == "inline", TR.normalize_inline(F.col("entry.inline_result.results"))).when(
        source == "legacy_inline", TR.normalize_inline(F.col("entry.transcript.results"))
    )
    answered = asked.join(entries, ["operation_name", "gcs_uri"]).select(
        "video_id", source.alias("source"), stored_uri(F.col("entry"), source).alias("result_uri"), inline.alias("inline")
    )
    wanted = answered.where(F.col("result_uri").isNotNull()).select("result_uri")
    files = stored.withColumn("is_late", F.lit(False)).unionByName(late.withColumn("is_late", F.lit(True)))
    files = files.join(wanted, "result_uri", "left_semi").groupBy("result_uri").agg(
        F.min("is_late").alias("is_late"), F.min_by("results", "is_late").alias("results")
    )
    return answered.join(files, "result_uri", "left").select(
        "video_id", "source", "result_uri", "is_late", F.coalesce("inline", F.when(F.col("results").isNotNull(), TR.normalize_stored(F.col("results")))).alias("norm")
    )


def restorable_transcripts(inventory: DataFrame, results: DataFrame) -> DataFrame:
    """Done videos whose transcript file is missing, blank or was recorded before its result came.

    ``inventory`` is ``artifact_inventory`` with the status and path columns; ``results``
    is ``results_at_hand``. ``action`` is ``restore`` where the result holds text, else
    ``recognise``. ``norm`` goes along for writing the files.
    """
    done = inventory.where((F.col("transcription_status") == "done") & F.col("transcript_path").isNotNull())
    v = done.join(results, "video_id", "left")
    text = F.when(F.col("norm").isNotNull(), TR.transcript_text(F.col("norm")))
    reason = F.when(~F.col("transcript_exists"), "missing").when(F.col("transcript_blank"), "blank").when(F.col("is_late"), "late")
    return v.select(
        "video_id",
        reason.alias("reason"),
        F.coalesce("source", F.lit("none")).alias("source"),
        F.when(F.coalesce(strip_ws(text), F.lit("")) != "", "restore").otherwise("recognise").alias("action"),
        text.alias("transcript_text"),
        F.when(F.col("norm").isNotNull(), F.size(TR.file_words(F.col("norm")))).cast("long").alias("n_words"),
        F.when(F.col("norm").isNotNull(), TR.sentence_count(F.col("norm"))).alias("n_sentences"),
        "norm",
    ).where(F.col("reason").isNotNull())


def synchronous_outcomes(videos: DataFrame, files: DataFrame, replies: DataFrame, root: str) -> DataFrame:
    """What a synchronous run makes of the service's ``replies`` (``audio_path``, ``error``, ``results`` as in stored files).

    One row per video whose audio is done and whose transcription is queued or failed: the new
    status, error and attempts, and ``norm``, the normalised result of done ones.
    """
    audio = F.when(F.coalesce("audio_output_path", F.lit("")) != "", F.col("audio_output_path")).otherwise(audio_path(root, F.col("video_id")))
    chosen = videos.where((F.col("audio_status") == "done") & F.col("transcription_status").isin(RUNNABLE))
    chosen = chosen.select("video_id", "transcription_attempts", audio.alias("audio_path"))
    # Frames make up nearly all of a listing and are no audio.
    listed = files.where(~F.col("path").rlike(FRAME_PATH_PATTERN)).select(F.col("path").alias("audio_path"), F.lit(True).alias("_exists")).distinct()
    v = chosen.join(listed, "audio_path", "left").join(replies.withColumn("_answered", F.lit(True)), "audio_path", "left")
    error = (
        F.when(F.col("_exists").isNull(), F.concat(F.lit("Audio output does not exist: "), F.col("audio_path")))
        .when(F.col("_answered").isNull(), F.concat(F.lit("No reply for "), F.col("audio_path")))
        .otherwise(error_text(F.col("error")))
    )
    return v.select(
        "video_id",
        "audio_path",
        F.when(error.isNull(), "done").otherwise("failed").alias("transcription_status"),
        error.alias("transcription_error"),
        (F.col("transcription_attempts") + 1).alias("transcription_attempts"),
        F.when(error.isNull(), TR.normalize_stored(F.col("results"))).alias("norm"),
    )


def results_by_name(files: DataFrame) -> DataFrame:
    """Per video the latest result file with text, found by the audio's name in its URI: ``video_id``, ``result_uri``, ``norm``."""
    named = TR.normalized_copies(files).withColumn("video_id", F.regexp_extract("result_uri", r"([^/]*?)_audio_full_[^/]*$", 1))
    spoken = named.where((F.col("video_id") != "") & (strip_ws(TR.transcript_text(F.col("norm"))) != ""))
    latest = spoken.groupBy("video_id").agg(F.max_by(F.struct("result_uri", "norm"), F.struct("written_at", "result_uri")).alias("r"))
    return latest.select("video_id", "r.result_uri", "r.norm")


def rebuilt_videos(seeds: DataFrame, files: DataFrame, results: DataFrame, root: str) -> DataFrame:
    """Seeded videos with the work that their files prove: statuses, outputs, and where the transcript comes from.

    ``results`` is ``results_by_name``; ``norm`` goes along for videos restored from a result.
    """
    vid = F.col("video_id")
    expected = seeds.withColumn("transcript_path", result_file(root, vid, TRANSCRIPT_FILE))
    v = artifact_inventory(expected, files, root, keep=[*seeds.columns[1:], "transcript_path"]).join(results, "video_id", "left")
    audio = (F.col("audio_status") == "queued") & F.col("audio_exists")
    framed = F.col("n_frames") > 0
    source = F.when(F.col("transcript_exists") & ~F.col("transcript_blank"), "file").when(F.col("norm").isNotNull(), "result")
    v = v.withColumn("transcript_source", source)
    spoken, restored = F.col("transcript_source").isNotNull(), F.col("transcript_source") == "result"
    values = {
        "audio_status": F.when(audio, "done").otherwise(F.col("audio_status")),
        "image_status": F.when(framed, "done").otherwise(F.col("image_status")),
        "transcription_status": F.when(spoken, "done").when(audio & (F.col("transcription_status") == "waiting_audio"), "queued").otherwise(F.col("transcription_status")),
    }
    return v.select(
        *[values.get(c, F.col(c)).alias(c) for c in seeds.columns],
        F.when(F.col("audio_exists"), audio_path(root, vid)).alias("audio_output_path"),
        F.when(framed, image_dir(root, vid)).alias("image_output_dir"),
        F.when(framed, F.col("n_frames")).alias("frame_count"),
        F.when(spoken, F.col("transcript_path")).alias("transcript_path"),
        F.when(restored, result_file(root, vid, TEXT_PANEL_FILE)).alias("text_panel_path"),
        F.when(restored, result_file(root, vid, SENTENCE_PANEL_FILE)).alias("sentence_panel_path"),
        "transcript_source",
        F.when(restored, F.col("result_uri")).alias("result_uri"),
        F.when(restored, F.col("norm")).alias("norm"),
    )


def source_frames(files: DataFrame, root: str) -> DataFrame:
    """``video_id``, ``frame_number`` (in the source video) and ``frame_time`` in seconds of every listed frame file."""
    path = rf"(?s)^\Q{root.rstrip('/')}/\E([^/]+)/{IMAGE_DIR}/{FRAME_PREFIX}([0-9]+)\.png\z"
    number = F.regexp_extract("path", path, 2).try_cast("long")
    return files.where(F.col("path").rlike(path)).select(
        F.regexp_extract("path", path, 1).alias("video_id"), number.alias("frame_number"), (number / F.lit(SOURCE_FRAME_RATE)).alias("frame_time")
    )


def spoken_words(results: DataFrame) -> DataFrame:
    """Every word of ``results`` (``video_id``, ``norm``) that fills some time, with the number of its sentence.

    A word without a start time begins at 0 only if it is the first one; others are left out.
    """
    words = results.select("video_id", F.posexplode(TR.file_words(F.col("norm"))).alias("pos", "w"))
    words = words.select(
        "video_id", (F.col("pos") + 1).cast("long").alias("word_index"), F.col("w.word").alias("text"), "w.onset", "w.offset", "w.has_onset"
    )
    placed = F.col("has_onset") | (F.col("word_index") == 1)
    return TR.with_sentence_ids(words, ["video_id"]).where(placed & (F.col("onset") < F.col("offset"))).drop("has_onset")


def _stretch(time: Column, width: Column | float) -> Column:
    return F.floor(time / width).cast("long")


def words_at_frames(frames: DataFrame, spoken: DataFrame) -> DataFrame:
    """``frames`` with the word spoken at ``frame_time``: the latest one begun and not over, of several the first in order.

    Words are gathered by stretches of the video, so that a join on video and stretch
    finds them and a video with very many frames is spread over many tasks. A word is in
    stretches at least as long as itself, thus in two at most. Frames in silence have
    nulls. ``spoken`` (of ``spoken_words``) is read more than once.
    """
    level = F.greatest(F.lit(0), F.ceil(F.log((F.col("offset") - F.col("onset")) / STRETCH_SECONDS) / F.log(F.lit(float(WIDER))))).cast("int")
    width = F.lit(STRETCH_SECONDS) * F.pow(F.lit(float(WIDER)), F.col("level"))
    placed = spoken.withColumn("level", level).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(_stretch(F.col("onset"), width), _stretch(F.col("offset"), width))))
    )
    # Compared field by field: the greatest onset, then the lowest index.
    word = F.struct("onset", (-F.col("word_index")).alias("back"), "offset", F.col("text").alias("word"), "sentence_id")
    gathered = placed.groupBy("video_id", "level", "stretch").agg(F.collect_list(word).alias("words"))
    found = []
    for (at,) in spoken.select(level.alias("level")).distinct().orderBy("level").collect():
        name = f"_words_{at}"
        side = gathered.where(F.col("level") == at).select("video_id", F.col("stretch").alias("_stretch"), F.col("words").alias(name))
        frames = frames.withColumn("_stretch", _stretch(F.col("frame_time"), STRETCH_SECONDS * WIDER**at)).join(side, ["video_id", "_stretch"], "left")
        found.append(F.coalesce(F.filter(name, lambda w: (w["onset"] <= F.col("frame_time")) & (F.col("frame_time") < w["offset"])), F.array()))
    if not found:
        empty = {"word_index": "long", "word": "string", "sentence_id": "long"}
        return frames.select("*", *[F.lit(None).cast(t).alias(c) for c, t in empty.items()])
    kept = [c for c in frames.columns if not c.startswith("_")]
    best = frames.select(*kept, F.array_max(F.concat(*found)).alias("_best"))
    return best.select(*kept, (-F.col("_best.back")).alias("word_index"), "_best.word", "_best.sentence_id")


def phrase_places(words: DataFrame, phrases: list[str], normal: Column) -> DataFrame:
    """Every place where consecutive words of a video equal a phrase's words.

    ``words`` has ``video_id``, ``word_index``, ``onset``, ``offset``; ``normal`` is the
    form of a word that is compared. ``onset`` is that of the first word, ``offset`` that of the last.
    """
    in_order = Window.partitionBy("video_id").orderBy("word_index")
    longest = max(len(p.split()) for p in phrases)
    w = words.withColumn("_n0", normal).withColumn("_e0", F.col("offset"))
    for k in range(1, longest):
        w = w.withColumn(f"_n{k}", F.lead("_n0", k).over(in_order)).withColumn(f"_e{k}", F.lead("_e0", k).over(in_order))
    places = []
    for phrase in phrases:
        parts = phrase.split()
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & (F.col(f"_n{k}") == part)
        places.append(F.when(same, F.struct(F.lit(phrase).alias("phrase"), F.col(f"_e{len(parts) - 1}").alias("end"))))
    found = w.withColumn("_found", F.explode(F.array_compact(F.array(*places))))
    return found.select(F.col("_found.phrase").alias("phrase"), "video_id", "word_index", "onset", F.col("_found.end").alias("offset"))
