"""Sequential spill files for data that does not fit in a task's memory."""

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa

from visitmart.sources.task_files import resolve_arrow_path


class Spool:
    """Spills batches to a new file in ``folder`` for sequential reads. The file is deleted when the ``with`` block exits.

    Each batch is written as a separate IPC stream, so their schemas may differ. A retried task writes new files.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], folder: str):
        self.system, parent = resolve_arrow_path(folder)
        self.path = f"{parent}/{uuid.uuid4().hex}.arrows"
        self.count = 0
        with self.system.open_output_stream(self.path) as sink:
            for batch in batches:
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write_batch(batch)
                self.count += 1

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        with self.system.open_input_stream(self.path) as source:
            for _ in range(self.count):
                yield from pa.ipc.open_stream(source)

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *_) -> None:
        self.system.delete_file(self.path)
