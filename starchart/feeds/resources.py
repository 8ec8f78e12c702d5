"""The FHIR resources ``Patient`` and ``AllergyIntolerance``, and how each becomes a flat row.

Of every list, staging keeps the first item, even where a later one would say more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starchart.functions.temporal import parse_date, parse_timestamp
from starchart.functions.text import (
    clean,
    join_and_clean,
    clean_lower,
    first_non_blank,
    strip,
)
from starchart.functions.vocabulary import Vocabulary
from starchart.schema import (
    ALLERGY_FEED,
    PATIENT_FEED,
    STG_ALLERGY,
    STG_PATIENT,
    UNKNOWN_LABEL,
    Table,
)

# The allergy categories that the warehouse accepts, and the spellings that it corrects.
CATEGORIES = Vocabulary(
    terms=("food", "medication", "environment", "biologic", "pet allergy"),
    synonyms={"environmental": "environment"},
)


class Attribute(NamedTuple):
    """A staging column: the top-level field that it comes from, and how it is made of that."""

    field: str
    derive: Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class Feed:
    """One kind of feed.

    Attributes:
        name: How reports call the feed.
        resource_type: The ``resourceType`` that its documents must have.
        fields: The top-level fields read besides ``resourceType`` and ``id``, with their types.
            Dates are text here, so that a bad date is a warning and not a reject.
        attributes: The staging columns that describe a record, by name.
        watched: The attributes whose absence is worth a warning, in the order they are reported.
        lines: The table that retains the delivered lines.
        staging: The table that accepted records are staged in.
    """

    name: str
    resource_type: str
    fields: Mapping[str, str]
    attributes: Mapping[str, Attribute]
    watched: tuple[str, ...]
    lines: Table
    staging: Table

    def reading(self, *fields: str) -> Feed:
        """This feed with only some fields and their attributes, which saves the parser work."""
        attributes = {
            name: one for name, one in self.attributes.items() if one.field in fields
        }
        types = {name: self.fields[name] for name in fields}
        return replace(self, fields=types, attributes=attributes)

    def reading_watched(self) -> Feed:
        """This feed with just enough fields to find its warnings."""
        return self.reading(*(self.attributes[name].field for name in self.watched))


def first(items: Column) -> Column:
    """The first item of a list, null if it is empty."""
    return F.get(items, 0)


def extract_coding_field(concept: Column, part: str) -> Column:
    """The cleaned system, code or display of a concept's first coding."""
    return clean(first(concept["coding"])[part])


def _extract_full_name(names: Column) -> Column:
    given = join_and_clean(first(names)["given"])
    family = clean(first(names)["family"])
    return F.nullif(F.concat_ws(" ", given, family), F.lit(""))


def _normalize_gender(gender: Column) -> Column:
    return F.coalesce(clean_lower(gender), F.lit(UNKNOWN_LABEL))


def _extract_phone(contacts: Column) -> Column:
    phones = F.filter(contacts, lambda contact: contact["system"] == "phone")
    return clean(first(phones)["value"])


def _extract_reference_id(patient: Column) -> Column:
    """What follows the last slash, possibly nothing; null without a slash."""
    target = patient["reference"]
    return F.when(target.contains("/"), F.substring_index(strip(target), "/", -1))


def _extract_allergen_display(concept: Column) -> Column:
    return F.coalesce(extract_coding_field(concept, "display"), clean(concept["text"]))


def _extract_first_manifestation(reactions: Column) -> Column:
    return first(first(reactions)["manifestation"])


PATIENTS = Feed(
    name="patient",
    resource_type="Patient",
    fields={
        "name": "array<struct<family string, given array<string>>>",
        "telecom": "array<struct<system string, value string>>",
        "gender": "string",
        "birthDate": "string",
        "address": """array<struct<
            line array<string>, city string, state string, postalCode string, country string>>""",
    },
    attributes={
        "full_name": Attribute("name", _extract_full_name),
        "gender": Attribute("gender", _normalize_gender),
        "birth_date": Attribute("birthDate", parse_date),
        "address_line": Attribute(
            "address", lambda places: join_and_clean(first(places)["line"])
        ),
        "city": Attribute("address", lambda places: clean(first(places)["city"])),
        "state": Attribute("address", lambda places: clean(first(places)["state"])),
        "postal_code": Attribute(
            "address", lambda places: clean(first(places)["postalCode"])
        ),
        "country": Attribute("address", lambda places: clean(first(places)["country"])),
        "phone": Attribute("telecom", _extract_phone),
    },
    watched=("postal_code", "birth_date", "city", "phone"),
    lines=PATIENT_FEED,
    staging=STG_PATIENT,
)


def allergy_feed(categories: Vocabulary = CATEGORIES) -> Feed:
    """The allergy feed, with its categories conformed to the given vocabulary."""
    return Feed(
        name="allergy",
        resource_type="AllergyIntolerance",
        fields={
            "type": "string",
            "category": "array<string>",
            "criticality": "string",
            "code": """struct<
                coding array<struct<system string, code string, display string>>, text string>""",
            "patient": "struct<reference string>",
            "recordedDate": "string",
            "reaction": """array<struct<
                severity string,
                manifestation array<struct<coding array<struct<code string, display string>>>>>>""",
        },
        attributes={
            "patient_id": Attribute("patient", _extract_reference_id),
            "allergy_type": Attribute("type", clean),
            "category": Attribute(
                "category", lambda raw: categories.conform(first_non_blank(raw))
            ),
            "criticality": Attribute("criticality", clean),
            "allergen_system": Attribute(
                "code", lambda concept: extract_coding_field(concept, "system")
            ),
            "allergen_code": Attribute(
                "code", lambda concept: extract_coding_field(concept, "code")
            ),
            "allergen_display": Attribute("code", _extract_allergen_display),
            "reaction_code": Attribute(
                "reaction",
                lambda raw: extract_coding_field(
                    _extract_first_manifestation(raw), "code"
                ),
            ),
            "reaction_display": Attribute(
                "reaction",
                lambda raw: extract_coding_field(
                    _extract_first_manifestation(raw), "display"
                ),
            ),
            "severity": Attribute(
                "reaction", lambda raw: clean_lower(first(raw)["severity"])
            ),
            "recorded_date": Attribute("recordedDate", parse_timestamp),
        },
        watched=("category", "recorded_date", "criticality", "allergen_code"),
        lines=ALLERGY_FEED,
        staging=STG_ALLERGY,
    )


def build_feeds_for_load(categories: Vocabulary = CATEGORIES) -> tuple[Feed, Feed]:
    """Both feeds as a load reads them: it also notes any raw category that it cannot map."""

    def unmapped(raw: Column) -> Column:
        return F.when(
            categories.conform(first_non_blank(raw)).isNull(), first_non_blank(raw)
        )

    allergies = allergy_feed(categories)
    noted = {
        **allergies.attributes,
        "unmapped_category": Attribute("category", unmapped),
    }
    return PATIENTS, replace(allergies, attributes=noted)


ALLERGIES = allergy_feed()
FEEDS = (PATIENTS, ALLERGIES)
