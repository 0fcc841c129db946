"""Registry of model parameters and evaluation metrics from training jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from stubmill.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ModelRegistry:
    """Store one record per job run, allowing rollback to an earlier model.

    Model artifacts that grow with the data are stored as tables in the ``models`` namespace instead.
    """

    def __init__(self, warehouse: Warehouse, job_name: str):
        self._files = warehouse.files
        self._job = job_name
        self._folder = warehouse.state_path(f"models/{job_name}")

    def record(self, parameters: Mapping[str, Any], **scores: float | None) -> None:
        path = f"{self._folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}.json"
        self._files.create_json(path, {"parameters": parameters, "scores": scores})
        logger.info("%s: %s", self._job, scores)

    def latest(self) -> dict[str, Any] | None:
        """Return the ``parameters`` and ``scores`` of the latest run, or None if there are no runs."""
        file_name = self._files.last_name(f"{self._folder}/*.json")
        return (
            self._files.read_json(f"{self._folder}/{file_name}") if file_name else None
        )
