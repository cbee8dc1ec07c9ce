"""Split publishers into train and test sets, and publish model evaluation reports."""

from __future__ import annotations

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame

from transitloom.operators.joins import SkewAwareLookup
from transitloom.storage.store import Snapshot, open_output
from transitloom.timetable.tables import Timetable

log = logging.getLogger(__name__)

SEED = 7

_MODEL_NAME = "model"


def train_test_split(timetable: Timetable) -> SkewAwareLookup:
    """Assign each feed a ``split``: ``test`` for one publisher in five, otherwise ``train``.

    A publisher's snapshots are near duplicates, so splitting by row or by feed would leak training
    data into the test set.
    """
    split_expr = "if(pmod(publisher_id, 5) = 1, 'test', 'train') AS split"
    return SkewAwareLookup(
        timetable.deliveries.selectExpr("feed_id", split_expr), "feed_id"
    )


def publish_report(
    report: DataFrame, name: str, model: Model | None, output: str | None
) -> None:
    """Publish and log a small report, and save the associated model."""
    run = open_output(report.sparkSession, output, name).begin()
    if model is not None:
        model.save(run.path_for(_MODEL_NAME))
    run.write(name, report)
    for row in run.commit().read(name).collect():
        log.info("%s: %s", name, row.asDict())


def model_path(snapshot: Snapshot, report_name: str) -> str:
    """Return the path of the model saved with a published report."""
    (folder,) = snapshot.tables[report_name].folders
    return snapshot.store.folder.child(f"{folder.rpartition('/')[0]}/{_MODEL_NAME}")
