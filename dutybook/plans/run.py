"""Shared setup for batch jobs that write tables."""

from collections.abc import Sequence

from dutybook.sources import files
from dutybook.sources.raw import BUILT_ON, RawTables
from dutybook.sources.sinks import OutputFolder


def open_run(
    job: str, raw: RawTables, tables: Sequence[str], out_dir: str | None, **settings
) -> OutputFolder:
    """Reserve ``out_dir`` for a job with the given input ``tables`` and ``settings``.

    The run metadata includes a fingerprint of the input files (paths, sizes and modification
    times), so a run with different input is rejected instead of reusing or mixing with earlier
    results. The input directory is also recorded, so a downstream job can read from ``out_dir``.
    """
    digest = files.fingerprint(
        raw.spark, [path for table in tables for path in raw.paths_of(table)]
    )
    settings[BUILT_ON] = files.qualify_path(raw.spark, raw.folder)
    if out_dir and files.qualify_path(raw.spark, str(out_dir)) == settings[BUILT_ON]:
        raise ValueError(
            f"{out_dir} is the input of {job}; give its output a new folder"
        )
    return OutputFolder(raw.spark, out_dir, job, inputs=digest, **settings)
