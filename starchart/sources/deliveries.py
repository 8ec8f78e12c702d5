"""Input deliveries and their discovery in a drop folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starchart.files import HadoopFileSystem
from starchart.functions.temporal import as_utc


@dataclass(frozen=True, order=True)
class Delivery:
    """The input of one run.

    Attributes:
        load_time: The timestamp recorded on all output of the run. Naive values are treated as UTC.
        patients: An NDJSON file of patients, or a folder of such files.
        allergies: An NDJSON file of allergies, or a folder of such files.
    """

    load_time: datetime
    patients: str
    allergies: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "load_time", as_utc(self.load_time))


def run_label(load_time: datetime) -> str:
    """Return a run's label: its load time in ISO 8601 basic format, e.g. ``20250113T031100``."""
    iso_timestamp = (
        as_utc(load_time).isoformat(timespec="microseconds").rstrip("0").rstrip(".")
    )
    return iso_timestamp.replace("-", "").replace(":", "")


def run_label_column(load_time_col: str) -> Column:
    """Format a timestamp column in the same way as ``run_label``."""
    return F.translate(F.col(load_time_col).cast("string"), " -:", "T")


def find_deliveries(spark: SparkSession, drop_folder: str) -> list[Delivery]:
    """List the deliveries in a drop folder, oldest first.

    Each is a subfolder named by its ``run_label``, containing ``patient`` and ``allergy`` folders.
    """
    fs = HadoopFileSystem(spark, drop_folder)
    if not fs.exists(drop_folder):
        raise FileNotFoundError(f"no such drop folder: {drop_folder}")
    return sorted(
        Delivery(
            datetime.fromisoformat(name),
            f"{drop_folder}/{name}/patient",
            f"{drop_folder}/{name}/allergy",
        )
        for name in fs.names(drop_folder)
    )
