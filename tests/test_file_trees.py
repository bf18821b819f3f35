"""Test byte-for-byte copying of directory trees."""

from hashlib import sha256
from pathlib import Path

import pytest

from flightloom.errors import JobError, MissingData
from flightloom.operators.file_trees import checksum_tree, copy_tree
from flightloom.sources.files import Location
from tests.support import assert_rows

FILES = {
    "_SUCCESS": b"",
    ".hidden": b"\x00\xff",
    "day=1/a b+c%20#?.csv": b"same",
    "day=1/_temporary/deep/er/ü.json": b"same",
    "not really.gz": b"plain",
}


def write(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def trees(spark, tmp_path) -> tuple[Location, Location]:
    write(tmp_path / "the source", FILES)
    return Location(spark, f"{tmp_path}/the source"), Location(
        spark, f"{tmp_path}/target"
    )


def test_copy_preserves_paths_contents_and_unrelated_target_files(trees, tmp_path):
    write(tmp_path / "target", {"keep.txt": b"old", ".hidden": b"a longer old content"})
    assert copy_tree(*trees) == len(FILES)
    expected = FILES | {"keep.txt": b"old"}
    assert (
        read_tree(tmp_path / "target") == expected
        and read_tree(tmp_path / "the source") == FILES
    )
    expected_checksums = [
        (name, len(data), sha256(data).hexdigest()) for name, data in expected.items()
    ]
    assert_rows(checksum_tree(trees[1]), expected_checksums)


def test_overwritten_file_does_not_fail_on_stale_checksum(trees):
    source, target = trees
    (target / "not really.gz").write_text("other")
    copy_tree(source, target)
    assert (target / "not really.gz").read_text() == "plain"


def test_single_file_failure_raises_after_copying_remaining_files(trees, tmp_path):
    (tmp_path / "target" / "_SUCCESS").mkdir(parents=True)
    with pytest.raises(JobError, match="1 of 5 files .* _SUCCESS"):
        copy_tree(*trees)
    assert len(read_tree(tmp_path / "target")) == 4


def test_rejects_missing_source_and_nested_target(trees):
    source, target = trees
    with pytest.raises(MissingData):
        copy_tree(target, source)
    with pytest.raises(JobError, match="within"):
        copy_tree(source, source / "copy")
