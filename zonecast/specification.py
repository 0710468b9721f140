"""Poisson model specifications: an intercept and terms mapped to model input columns."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from zonecast.errors import SpecificationError


@dataclass(frozen=True)
class Term:
    """A model term with its input column and coefficient."""

    name: str
    column: str
    coefficient: float


@dataclass(frozen=True)
class Specification:
    """Intercept and ordered terms that sum to the log of a household's expected vehicle count."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def from_coefficients(
        cls,
        coefficients: Mapping[str, float],
        field_map: Mapping[str, str] | None = None,
    ) -> Specification:
        """Build a specification whose first coefficient is the intercept, regardless of its name.

        A non-empty `field_map` must map every other term to a column. Without one,
        each term's name is used as its column name.
        """
        if not coefficients:
            raise SpecificationError("a specification needs at least an intercept")
        values = {
            name: _finite_number(name, value) for name, value in coefficients.items()
        }
        intercept_name, *names = values
        columns = field_map or {name: name for name in names}
        if unmapped := [name for name in names if columns.get(name) is None]:
            raise SpecificationError(f"terms missing from the field map: {unmapped}")
        return cls(
            values[intercept_name], tuple(Term(n, columns[n], values[n]) for n in names)
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Specification:
        """Build a specification from the `coeffs` and `field_map` sections of a file."""
        sections = ("coeffs", "field_map")
        if missing := [
            key for key in sections if not isinstance(document.get(key), Mapping)
        ]:
            raise SpecificationError(f"the specification lacks the sections {missing}")
        return cls.from_coefficients(document["coeffs"], document["field_map"])

    def to_document(self) -> dict[str, Any]:
        """Serialize the specification to the format read by `from_document`."""
        slopes = {term.name: term.coefficient for term in self.terms}
        return {
            "coeffs": {"intercept": self.intercept, **slopes},
            "field_map": {term.name: term.column for term in self.terms},
        }

    @property
    def columns(self) -> list[str]:
        """The distinct columns that the model reads, in term order."""
        return list(dict.fromkeys(term.column for term in self.terms))

    def require_columns(self, available: Collection[str]) -> None:
        """Raise if any term's column is not in `available`. Names must match exactly."""
        if missing := {
            t.name: t.column for t in self.terms if t.column not in available
        }:
            raise SpecificationError(f"terms without an input column: {missing}")


def _finite_number(name: str, value: Any) -> float:
    try:
        number = float(value)
    except (TypeError, ValueError):
        number = math.nan
    if not math.isfinite(number):
        raise SpecificationError(
            f"the coefficient of {name!r} is not a finite number: {value!r}"
        )
    return number


# Coefficients of the default Poisson vehicle-count model, in summation order.
DEFAULT_SPECIFICATION = Specification.from_coefficients(
    {
        "intercept": -0.09,
        "hhsize_cat1": 0.5648,
        "hhsize_cat2": 0.4679,
        "hhsize_cat3": 0.5256,
        "hhsize_cat4": 0.5206,
        "employed_cat0": 0.4885,
        "employed_cat1": 0.08804,
        "employed_cat2": 0.1935,
        "dum_income": -0.2752,
        "actden": -0.00597,
        "intden": -0.00064,
        "pct4way": -0.00083,
        "pctemp10a": -0.00065,
        "pctemp30a": -0.00094,
        "pctemp30t": -0.00108,
    }
)
