"""Research extract of pseudonymized allergy events with k-anonymous demographics.

State is suppressed for patients whose (gender, birth decade, state) group is below the minimum
size. Patients whose group is still too small after that are withheld from the extract.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.analytics.population import get_current_patients
from starchart.operators.pairing import with_group_size
from starchart.scratch import materialize
from starchart.sources.store import TableStore
from starchart.sources.tables import Star

log = logging.getLogger(__name__)

EXTRACT_TABLE = "research_extract"
WITHHELD_TABLE = "research_withheld"

_DEMOGRAPHIC_COLUMNS = ("gender", "birth_decade", "state")
_CLINICAL_COLUMNS = (
    "allergen_code",
    "category",
    "reaction_code",
    "severity",
    "criticality",
)


def publish_extract(
    store: TableStore, star: Star, min_group_size: int, secret: str | None = None
) -> DataFrame:
    """Write the extract, validate its group sizes, and publish it with counts of withheld data.

    ``subject`` is a hash of the patient id salted with ``secret``. If no secret is given, a random
    one is generated and discarded, so subjects cannot be linked across extracts.
    """
    patients = materialize(_generalise(_get_demographics(star), min_group_size))
    salted_id = F.concat(F.lit(secret or secrets.token_hex(32)), "patient_id")
    released = patients.filter("is_released").withColumn(
        "subject", F.sha2(salted_id, 384).substr(1, 32)
    )
    year = F.year("recorded_date").alias("recorded_year")
    events = (
        star.events()
        .select("patient_id", *_CLINICAL_COLUMNS, year)
        .join(released, "patient_id")
    )
    columns = [
        "subject",
        *_DEMOGRAPHIC_COLUMNS,
        "state_hidden",
        *_CLINICAL_COLUMNS,
        "recorded_year",
    ]
    withheld = patients.filter("NOT is_released").selectExpr(
        "count(*) AS patients", "coalesce(sum(facts), 0) AS facts"
    )
    # Reorder the rows, since the warehouse's row order could help re-identify patients.
    shuffled = (
        events.select(*columns).repartition(*columns).sortWithinPartitions(*columns)
    )
    extract, report = store.write_all(
        {EXTRACT_TABLE: shuffled, WITHHELD_TABLE: withheld}
    )

    subjects = (
        store.read_draft(extract).select("subject", *_DEMOGRAPHIC_COLUMNS).distinct()
    )
    if (
        not subjects.groupBy(*_DEMOGRAPHIC_COLUMNS)
        .count()
        .filter(F.col("count") < min_group_size)
        .isEmpty()
    ):
        raise RuntimeError(
            f"the extract has a group of fewer than {min_group_size} subjects"
        )
    store.publish([extract, report])
    log.info(
        "withheld from the extract: %s", store.read(WITHHELD_TABLE).first().asDict()
    )
    return store.read(EXTRACT_TABLE)


def _get_demographics(star: Star) -> DataFrame:
    """Return demographics and fact counts for current patients with facts on any version."""
    per_version = (
        star.facts.groupBy("patient_key").count().join(star.patients, "patient_key")
    )
    fact_counts = per_version.groupBy("patient_id").agg(F.sum("count").alias("facts"))
    birth_year = F.year("birth_date")
    return (
        get_current_patients(star.patients, "gender", "birth_date", "state")
        .withColumn("birth_decade", birth_year - F.pmod(birth_year, F.lit(10)))
        .join(fact_counts, "patient_id")
        .select("patient_id", *_DEMOGRAPHIC_COLUMNS, "facts")
    )


def _generalise(patients: DataFrame, min_group_size: int) -> DataFrame:
    is_small_group = F.col("size") < min_group_size
    generalised = with_group_size(
        materialize(patients), _DEMOGRAPHIC_COLUMNS
    ).withColumns(
        {
            "state_hidden": is_small_group,
            "state": F.when(~is_small_group, F.col("state")),
        }
    )
    regrouped = with_group_size(
        generalised.drop("size"), [*_DEMOGRAPHIC_COLUMNS, "state_hidden"]
    )
    return regrouped.withColumn("is_released", ~is_small_group).drop("size")
