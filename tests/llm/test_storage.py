"""Addresses of the shared folder, as Spark names them."""

import pytest

from sheetstar.llm.storage import create_file, file_system, open_file


@pytest.mark.parametrize(
    ("address", "kind", "path"),
    [
        ("s3a://bucket/folder?region=eu-west-1", "s3", "bucket/folder"),
        ("dbfs:/shared/folder", "local", "/dbfs/shared/folder"),
        ("/shared/folder", "local", "/shared/folder"),
        ("file:///shared/folder", "local", "/shared/folder"),
    ],
)
def test_addresses_of_object_stores(address, kind, path):
    files, found = file_system(address)
    assert (files.type_name, found) == (kind, path)


def test_files_are_written_and_read(tmp_path):
    address, file = create_file(f"file://{tmp_path}", ".bin")
    with file:
        file.write(b"0123456789")
    with open_file(address) as file:
        file.seek(4)
        assert file.read(3) == b"456"
