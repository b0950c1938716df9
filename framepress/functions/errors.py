"""Error texts recorded on videos and batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error texts recorded on videos and batches, worded exactly as existing status tables hold them.
OPERATION_FAILED_PREFIX, OPERATION_FAILED_SUFFIX = "Google operation failed with code ", "."
MISSING_RESULT_PREFIX = "Google response missing result for "
MISSING_TRANSCRIPT_PREFIX = "Google response missing transcript for "

# Phrases that mark an exhausted quota (matched ignoring ASCII case).
QUOTA_PHRASES = ["RESOURCE_EXHAUSTED", "ResourceExhausted", "Resource has been exhausted", "check quota"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; other letters stay as they are."""
    return F.translate(text, _UPPER, _LOWER)


def error_text(err: Column) -> Column:
    """Null unless the code is non-zero; then the message, or a default naming the code."""
    code, message = err["code"], err["message"]
    return F.when(
        code.isNotNull() & (code != 0),
        F.when(message.isNotNull() & (message != ""), message).otherwise(
            F.concat(F.lit(OPERATION_FAILED_PREFIX), code.cast("string"), F.lit(OPERATION_FAILED_SUFFIX))
        ),
    )


def missing_result_text(uri: Column) -> Column:
    return F.concat(F.lit(MISSING_RESULT_PREFIX), uri, F.lit("."))


def missing_transcript_text(uri: Column) -> Column:
    return F.concat(F.lit(MISSING_TRANSCRIPT_PREFIX), uri, F.lit("."))


def is_quota_error(text: Column) -> Column:
    lowered = ascii_lower(text)
    hit = F.lit(False)
    for phrase in QUOTA_PHRASES:
        hit = hit | lowered.contains(phrase.lower())
    return hit
