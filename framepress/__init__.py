"""framepress: Spark jobs that prepare large video collections for analysis.

The package turns a raw manifest of source videos into a per-video status
table, drives frame sampling, audio extraction and speech recognition across a
cluster through pluggable decoders and service clients, turns recognition
results into timed word, sentence and transcript tables (in batch or as a
stream), and reports on and repairs the processing status of every video.

Every operator takes and returns DataFrames; nothing per-video passes through
the Spark driver.
"""

__version__ = "0.1.0"
__all__ = ["session", "schemas"]
