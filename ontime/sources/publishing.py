"""Replace files and directories that downstream tools read by path, such as date partitions.

Output is staged and then renamed into place, so a failed write leaves published data unchanged. A manifest records
each swap before it starts, so the next run can complete an interrupted one. Nothing is deleted: replaced entries
move under ``_runs`` for a retention job to clean up. Assumes a single writer per root.
"""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

from ontime.sources import filesystem

_PENDING_MANIFEST = "_pending.json"


def publish(
    spark: SparkSession,
    root: str,
    write_fn: Callable[[str], None],
    overwrite_names: Collection[str] = (),
) -> None:
    """Call ``write_fn`` on a staging directory, then move its entries to ``root``, replacing any of the same name.

    Entries in ``overwrite_names`` are removed from ``root`` even if no replacement was written.
    """
    complete_pending_publish(spark, root)
    run_dir = f"_runs/{uuid.uuid4().hex}"
    write_fn(f"{root}/{run_dir}/new")
    to_remove = sorted(set(overwrite_names) - entries(spark, f"{root}/{run_dir}/new"))
    filesystem.publish_text(
        spark,
        f"{root}/{_PENDING_MANIFEST}",
        json.dumps({"run": run_dir, "emptied": to_remove}),
    )
    complete_pending_publish(spark, root)


def complete_pending_publish(spark: SparkSession, root: str) -> None:
    """Complete any pending swap. Jobs that depend on the entries under ``root`` must call this before reading them."""
    if not filesystem.exists(spark, f"{root}/{_PENDING_MANIFEST}"):
        return
    manifest = json.loads(filesystem.read_text(spark, f"{root}/{_PENDING_MANIFEST}"))
    run_dir = f"{root}/{manifest['run']}"
    existing = entries(spark, root)
    staged = entries(spark, f"{run_dir}/new")
    moves = {}
    for name in sorted({*staged, *manifest["emptied"]}):
        if name in existing:
            moves[f"{root}/{name}"] = f"{run_dir}/old/{name}"
        if name in staged:
            moves[f"{run_dir}/new/{name}"] = f"{root}/{name}"
    filesystem.move(
        spark, moves | {f"{root}/{_PENDING_MANIFEST}": f"{run_dir}/done.json"}
    )


def entries(spark: SparkSession, path: str) -> set[str]:
    """Return the entry names in a directory, excluding hidden ones (prefixed with ``_`` or ``.``)."""
    return {
        name
        for name in filesystem.names_in(spark, path)
        if not name.startswith(("_", "."))
    }
