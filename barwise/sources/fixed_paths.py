"""Publish a report's current tables at fixed paths, for tools that are not edition-aware.

On a mounted file system each table is a symlink to its data. Other stores have no links, so Spark
copies the tables that changed. Set ``CONFIG_KEY`` to ``false`` if nothing reads these paths.

The new folder is staged, then swapped in with two renames: one retires the old folder and the other
moves the new one into place. An in-flight scan of these paths fails rather than mix two editions.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrameWriter

from barwise.errors import BarwiseError
from barwise.session import run_concurrently
from barwise.sources.files import Folder
from barwise.sources.tables import Table

log = logging.getLogger(__name__)

CONFIG_KEY = "spark.barwise.report.fixedPaths"

# Records which edition is published in the folder and the inputs it was built from.
_EDITION_FILE = "_edition.json"


class FixedPathPublisher:
    """Publishes data folders of ``store`` as named tables under ``path``."""

    def __init__(self, path: str, store: Table) -> None:
        self.path = path
        self._store = store
        self._folder = partial(Folder, store.spark)
        self._aside = f"{store.path}/shown"
        self._shown_here: str | None = None

    def show(
        self,
        folders: Mapping[str, str],
        metadata: dict[str, Any],
        get_writer: Callable[[str], DataFrameWriter],
    ) -> None:
        """Publish each table's data folder under its name, using ``get_writer`` for any copies."""
        if self._store.spark.conf.get(CONFIG_KEY, "true").lower() == "false":
            return
        live_folder = self._folder(self.path)
        live_metadata = self._label()
        if live_metadata["folders"] == folders:
            return
        publish_id = uuid.uuid4().hex
        staging_path = f"{self._aside}/{publish_id}"
        retired_path = f"{self._aside}/{live_metadata['name']}"
        staging_folder = self._folder(staging_path)
        staging_folder.create_text(
            _EDITION_FILE,
            json.dumps({**metadata, "name": publish_id, "folders": folders}),
        )
        if staging_folder.has_links():
            unchanged = []
            for table, folder in folders.items():
                staging_folder.link(
                    table, *self._store.locations([folder]), seen_from=self.path
                )
        else:
            unchanged = [
                table for table, _ in folders.items() & live_metadata["folders"].items()
            ]
            copy_jobs = (
                partial(get_writer(table).save, f"{staging_path}/{table}")
                for table in folders.keys() - unchanged
            )
            run_concurrently(self._store.spark, *copy_jobs)

        if live_folder.exists():
            live_folder.move_to(retired_path)
        for table in unchanged:
            self._folder(f"{retired_path}/{table}").move_to(f"{staging_path}/{table}")
        staging_folder.move_to(self.path)
        if live_metadata["name"] == self._shown_here:
            self._folder(retired_path).remove()
        elif live_metadata["name"]:
            log.info("%s has expired and can be removed", retired_path)
        self._shown_here = publish_id

    def retired_locations(self) -> list[str]:
        """List the folders of retired editions and staging folders left by interrupted runs."""
        return [f"{self._aside}/{name}" for name in self._folder(self._aside).names()]

    def _label(self) -> dict[str, Any]:
        folder = self._folder(self.path)
        if not folder.exists():
            return {"name": "", "folders": {}}
        if not folder.has(_EDITION_FILE):
            raise BarwiseError(
                f"{self.path} is not a report; move it away and run the job again."
            )
        return json.loads(folder.read_text(_EDITION_FILE))
