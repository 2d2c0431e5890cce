"""Binary files in the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from sheetstar.session import checkpoint_root


def file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of an address and the path in it.

    Spark's names for object stores are taken too: ``s3a`` and ``s3n`` are S3,
    and ``dbfs:/`` is the folder under which such a cluster mounts that store.
    """
    scheme, colon, rest = address.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        address = f"s3:{rest}"
    elif colon and scheme == "dbfs":
        address = f"/dbfs/{rest.lstrip('/')}"
    return pyarrow.fs.FileSystem.from_uri(address)


def new_folder(spark: SparkSession, name: str) -> str:
    """Make a new folder for binary files under the shared folder and return its address."""
    address = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    files, path = file_system(address)
    files.create_dir(path)
    return address


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` open for writing, under a name that no other attempt of the task uses."""
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    files, path = file_system(address)
    return address, files.open_output_stream(path, compression=None)


def open_file(address: str) -> pa.NativeFile:
    """A file open for reading at any position."""
    files, path = file_system(address)
    return files.open_input_file(path)
