"""Simulate a job crashing after its data files are written but before the table version is published."""

from contextlib import contextmanager
from unittest.mock import patch

from gaugebook.cluster.files import Location


class Stopped(Exception):
    pass


@contextmanager
def stop_before_publishing(table_folder: str):
    """Raise ``Stopped`` on any attempt to publish a version of the table in ``table_folder``."""
    original_move_to = Location.move_to

    def move_or_raise(source: Location, target: Location) -> None:
        if f"/{table_folder}/_versions/" in str(target):
            raise Stopped
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_raise):
        yield
