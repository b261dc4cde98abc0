"""Tests for atomic folder creation."""

import pytest

from labelmill.sources.filesystem import FileSystem
from tests.helpers import Crash


def test_new_folder_is_created_atomically(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/result"
    with pytest.raises(Crash), fs.new_folder(path) as staging_dir:
        fs.write_note(f"{staging_dir}/first", "half done")
        raise Crash(staging_dir)
    assert not fs.exists(path)

    with fs.new_folder(path) as staging_dir:
        fs.write_note(f"{staging_dir}/second", "done")
    assert fs.data_names(path) == ["second"]
    with pytest.raises(FileExistsError), fs.new_folder(path):
        pytest.fail("a taken name must be refused before any work is done")
