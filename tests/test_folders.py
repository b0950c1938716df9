"""Work folders made by several tasks at once."""

import os

import pandas as pd

from framepress.functions.folders import folder_maker


def test_a_folder_that_another_task_made_keeps_its_files(scratch, monkeypatch):
    with folder_maker(scratch) as first, folder_maker(scratch) as second:
        folder = first("a", "audio_temp")
        open(f"{folder}/kept", "w").close()
        assert second("a", "image_temp") == f"{scratch}/a/image_temp"
        # As if the second task had looked before the first one made it.
        monkeypatch.setattr(os.path, "isdir", lambda path: False)
        assert first("a", "result_temp") == f"{scratch}/a/result_temp"
        monkeypatch.undo()
    assert os.listdir(scratch) == ["a"]
    assert sorted(os.listdir(f"{scratch}/a")) == ["audio_temp", "image_temp", "result_temp"]
    assert os.listdir(folder) == ["kept"]
