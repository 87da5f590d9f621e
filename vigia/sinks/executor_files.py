"""Files written by tasks, to any storage that pyarrow can open by URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType


@contextmanager
def whole_file(uri: str) -> Iterator[NativeFile]:
    """Write ``uri`` under a name of its own and put it in place once it is complete.

    A task that is run again, or twice at the same time, leaves one whole file.
    """
    filesystem, path = FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder, recursive=True)
    partial = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(partial, compression=None) as stream:
        yield stream
    if filesystem.get_file_info(path).type != FileType.NotFound:
        filesystem.delete_file(path)
    filesystem.move(partial, path)
