"""Structured Streaming jobs that keep planning state current as report rows arrive.

Each job reads a table folder as a file stream, removes repeated deliveries with a stateful
de-duplication, and folds every micro-batch into a state table kept in buckets by key. A batch
reads and writes only the buckets of its own keys, so its cost follows the new rows, not the whole
state. A re-run of a batch after a stop reads the same earlier buckets again, so nothing is counted
twice. The stream checkpoint (offsets
and de-duplication state) lives in the shared checkpoint folder, so a restarted job
resumes where it stopped.
"""

from cratewise.streaming.runner import fold_stream, stream_table

__all__ = ["fold_stream", "stream_table"]
