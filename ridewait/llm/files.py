"""Binary files in a shared folder, written by tasks that may run twice."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(path: str) -> Iterator:
    """A file to write to that appears at ``path`` once it is complete.

    ``path`` is a URI of any store pyarrow knows, or an absolute path.  A
    repeated task writes its own file and puts it in place of the first one.
    """
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    unfinished = f"{place}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as file:
        yield file
    store.move(unfinished, place)


def open_stream(path: str):
    """A file to read once from start to end."""
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_stream(place, compression=None)


def open_random(path: str):
    """A file to read at any offset."""
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)
