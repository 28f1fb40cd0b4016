"""Flat binary files in a folder that all executors share.

Spark has no writer for raw arrays, so tasks write and read them themselves:
plain files where the folder is mounted, else through pyarrow's file systems.
"""

from __future__ import annotations

import io
import os
from typing import BinaryIO
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """The path of a folder or file that the machine has mounted, else None."""
    parts = urlparse(uri)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def create_folder(uri: str) -> None:
    if path := mounted_path(uri):
        os.makedirs(path, exist_ok=True)
    else:
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(path, recursive=True)


def open_for_writing(uri: str) -> BinaryIO:
    if path := mounted_path(uri):
        return open(path, "wb")
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_output_stream(path)


def open_for_reading(uri: str) -> BinaryIO:
    """A file to seek in; also where it is not mounted only what is read is fetched."""
    if path := mounted_path(uri):
        return open(path, "rb")
    store, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(store.open_input_file(path), 1 << 20)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """A file's numbers; memory-mapped where the file is mounted. An empty file gives an empty array."""
    if path := mounted_path(uri):
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.empty(0, dtype)
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)
