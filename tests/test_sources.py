"""Reading manifest CSV files and listing an output root."""

import csv
import os
import random
import wave

import pandas as pd
import pytest

from framepress.operators import manifest as M
from framepress.sources.manifest_csv import ManifestError, read_manifest_csv

# Made-up manifest rows for the test, with the awkward values real exports contain.
HEADER = ["id", "path", "title", "is_downloaded", "has_heatmap", "contentDetails.duration", "channel"]
ROWS = [
    ["a1", r"\\nas01\yt\a1.mp4", 'He said "hi", then left', "downloaded", "False", "12.5", "x"],
    ["a2", r"C:\new\folder\a2.mp4", "two\nlines, and a comma", "Not Downloaded", "", "", ""],
    [" a3\t", "/m/a3.mp4", "", "y", "1", "P0D", "z"],
    ["a1", r"\\nas01\yt\a1.mp4", "back\\slash \\\"", "downloaded", "False", "12.50", "x"],
]


def _write(path, header, rows, bom=True):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_manifest_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "manifest_nas01.csv")
    _write(path, HEADER, ROWS)
    raw = read_manifest_csv(spark, path)
    got = [tuple(r) for r in M.manifest_scan(raw).collect()]
    with open(path, encoding="utf-8-sig", newline="") as fh:
        want = [tuple(r[:6]) for r in list(csv.reader(fh))[1:]]
    assert sorted(got) == sorted(want)
    assert {r.source_file for r in raw.collect()} == {"manifest_nas01.csv"}


def test_manifest_csv_missing_column(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    _write(path, ["id", "path", "title"], [["a", "b", "c"]], bom=False)
    with pytest.raises(ManifestError, match="is_downloaded"):
        read_manifest_csv(spark, path)


def test_manifest_csv_split_anywhere(spark, scratch):
    """Blocks of a few bytes begin within quotes, line ends and long values."""
    rng = random.Random(4)
    pieces = ['"', ",", "\n", "\r", "\r\n", "\\", " ", "a", "é", "\u2028", "漢字", "x" * 90, '""', "\t", "\ufeff"]
    want, paths = [], []
    for name, turn in (("a b+%41.csv", 1), ("b.csv", -1)):
        rows = [["".join(rng.choices(pieces, k=rng.randint(0, 6))) for _ in HEADER[:6]] for _ in range(60)] + [["", "p", "", "", "", ""]] * 3
        paths.append(os.path.join(scratch, name))
        with open(paths[-1], "w", encoding="utf-8-sig" if turn == 1 else "utf-8", newline="") as fh:
            w = csv.writer(fh, lineterminator="\r\n") if turn == 1 else csv.writer(fh, lineterminator="\n", quoting=csv.QUOTE_ALL)
            w.writerows([HEADER[:6][::turn], *[r[::turn] for r in rows]])
        want += [(name, *r) for r in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = [tuple(r) for r in read_manifest_csv(spark, paths).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("text, said", [("", "no header"), ("v1,/a,t,x,y,3\n", "no header"), (",".join(HEADER) + '\n"a,b\n', "never ends")])
def test_manifest_csv_rejects_broken_files(spark, scratch, text, said):
    good, bad = os.path.join(scratch, "good.csv"), os.path.join(scratch, "bad.csv")
    _write(good, HEADER, ROWS)
    with open(bad, "w", newline="") as fh:
        fh.write(text)
    with pytest.raises(ManifestError, match=f"bad.csv.*{said}"):
        read_manifest_csv(spark, [good, bad])


def _wav(path, channels):
    with wave.open(path, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(16000)
        w.writeframes(b"\x00\x00" * channels * 10)
