"""Plain output folders, readable by any engine, that are published atomically and can be replaced by a rerun."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kerbline.storage import files

REPLACED_FOLDER = "_replaced"


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path of a hidden staging folder that replaces ``path`` when the block succeeds.

    Previous output is never deleted: it is archived in the sibling ``_replaced`` folder, which readers skip. Raises
    ``ValueError`` if ``path`` contains anything other than the output of an earlier run.
    """
    target = files.qualify_path(spark, path)
    if not files.is_replaceable(spark, target):
        raise ValueError(
            f"{path} holds files that are not the output of an earlier run"
        )
    parent, _, name = target.rpartition("/")
    staging_path = files.reserve_folder(parent, f"_draft-{name}-")
    try:
        yield staging_path
        files.publish_text(spark, f"{staging_path}/{files.OUTPUT_MARKER}", "")
        if files.exists(spark, target):
            files.archive_folder(spark, target, f"{parent}/{REPLACED_FOLDER}")
        files.move_owned(spark, staging_path, target)
    finally:
        files.remove_owned(spark, staging_path)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`replacing_folder` has published complete output at this path."""
    return files.exists(spark, f"{path}/{files.OUTPUT_MARKER}")
