"""Controlled vocabularies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from starchart.functions.text import clean_lower


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The allowed terms for a field and the synonyms that map to them."""

    terms: tuple[str, ...]
    synonyms: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_terms = sorted(set(self.synonyms.values()) - set(self.terms))
        if unknown_terms:
            raise ValueError(
                f"synonyms lead to {unknown_terms}, which are not terms of the vocabulary"
            )

    def extended(
        self, terms: Iterable[str] = (), synonyms: Mapping[str, str] | None = None
    ) -> Vocabulary:
        """Return a new vocabulary with the given terms and synonyms added."""
        return Vocabulary((*self.terms, *terms), {**self.synonyms, **(synonyms or {})})

    def conform(self, text: Column | str) -> Column:
        """Map text to its canonical term, ignoring case and outer whitespace; null if unmatched."""
        aliases = {**{term: term for term in self.terms}, **self.synonyms}
        term_by_alias = {alias.lower(): term for alias, term in aliases.items()}
        lookup = F.create_map(
            *(F.lit(item) for pair in term_by_alias.items() for item in pair)
        )
        return F.try_element_at(lookup, clean_lower(text))
