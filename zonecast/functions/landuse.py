"""Measures of the built environment."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.basics import column, nan_to_null

# Density is measured in thousands of people and jobs; a balanced zone has 0.2 jobs per resident.
ACTIVITY_UNIT = 1000
BALANCED_JOBS_PER_RESIDENT = 0.2

# Intersections per square mile: car-oriented, followed by multi-modal and pedestrian-oriented,
# each split into three legs and four or more legs.
INTERSECTION_KINDS = ("d3bao", "d3bmm3", "d3bmm4", "d3bpo3", "d3bpo4")
FOUR_WAY_KINDS = ("d3bmm4", "d3bpo4")


def activity_per_area(
    residents: Column, jobs: Column, area: Column, unit: float = ACTIVITY_UNIT
) -> Column:
    """Compute activity density: residents plus jobs per unit of land area.

    Nonzero activity with zero area returns infinity, because a null would later be filled with 0
    and the zone scored as undeveloped. Zero activity with zero area returns null.
    """
    activity = (residents + jobs) / unit
    density = F.when(area == 0, F.signum(activity) * math.inf).otherwise(
        activity / area
    )
    return nan_to_null(density)


def job_population_balance(
    household_population: Column,
    group_population: Column,
    jobs: Column,
    jobs_per_resident: float = BALANCED_JOBS_PER_RESIDENT,
) -> Column:
    """Score the job-population balance, from 1 when balanced to 0 when either or both are zero."""
    balanced_jobs = (household_population + group_population) * jobs_per_resident
    imbalance = F.try_divide(F.abs(jobs - balanced_jobs), jobs + balanced_jobs)
    is_empty = (household_population == 0) & (group_population == 0) & (jobs == 0)
    return F.when(is_empty, 0.0).otherwise(nan_to_null(1 - imbalance))


def sum_intersection_densities(density_cols: tuple[str, ...]) -> Column:
    """Sum the given intersection density columns, returning null if any value is missing."""
    return nan_to_null(reduce(add, map(column, density_cols)))
