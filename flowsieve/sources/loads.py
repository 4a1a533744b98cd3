"""Commit a *load* (the output of one write) to a directory shared with other loads. No data is ever deleted."""

import re
import uuid
from collections.abc import Callable

from flowsieve.sources.storage import Location

# By default a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def append_load(
    root: Location,
    load_id: str,
    write_fn: Callable[[str], None],
    target_path_fn: Callable[[str], str],
) -> None:
    """Append the partitioned output of ``write_fn`` to ``root`` exactly once per ``load_id``.

    The load is fully staged under ``_loads``, then each partition directory is moved to the path returned by
    ``target_path_fn``. A retry finds the staging directory, skips the write and moves any remaining partitions.
    """
    staging_dir = root / "_loads" / load_id
    if not staging_dir.exists():
        staging_dir.create(write_fn)
    for partition in staging_dir.names():
        (staging_dir / partition).move_to(root / target_path_fn(partition))


def overwrite_load(
    root: Location,
    load_name: str,
    write_fn: Callable[[str], None],
    parent_dir_fn: Callable[[str], str] = str,
) -> None:
    """Overwrite a load with the partitioned output of ``write_fn``, at ``<parent_dir_fn(partition)>/<load_name>``.

    The load is fully staged first. Its existing directories in ``root`` are then moved to ``_superseded``, which
    readers ignore and a retention job may purge, and the new ones are moved into place. Retry if interrupted.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.=-]*", load_name, re.ASCII):
        raise ValueError(f"{load_name!r} cannot name a load")
    attempt_id = f"{load_name}-{uuid.uuid4().hex}"
    staging_dir = root / "_loads" / attempt_id
    staging_dir.create(write_fn)
    for partition in root.names():
        if (existing_dir := root / partition / load_name).exists():
            existing_dir.move_to(root / "_superseded" / attempt_id / partition)
    for partition in staging_dir.names():
        (staging_dir / partition).move_to(root / parent_dir_fn(partition) / load_name)
