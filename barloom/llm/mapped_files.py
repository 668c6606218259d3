"""Named arrays stored in a shared file that tasks write once and then memory-map."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from barloom.llm.batches import to_list_array
from barloom.sources.files import TaskFolder

Arrays = Mapping[str, np.ndarray]


def write_arrays(folder: TaskFolder, name: str, arrays: Arrays) -> None:
    """Write an Arrow file to a temporary path and rename it once complete, so task retries are safe."""
    fs, root = folder.open()
    batch = pa.record_batch(
        {key: to_list_array([len(array)], array) for key, array in arrays.items()}
    )
    temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(temp_path, f"{root}/{name}.arrow")


def map_arrays(folder: TaskFolder, name: str) -> Arrays:
    """Return the arrays as views of the memory-mapped file. Non-local files are read into memory instead."""
    fs, root = folder.open()
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(f"{root}/{name}.arrow") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
