"""Code dictionaries and text normalisations with fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliniflow.functions.common import as_col

# Specimen class code (first four characters of the lab's SMART class) -> specimen type.
SPECIMEN_TYPE_BY_CLASS = {
    "SM01": "Serum", "SM02": "Serum", "SM03": "Serum", "SM04": "Serum", "SM05": "Serum",
    "SM06": "Serum", "SM07": "Serum", "SM09": "Serum", "SM10": "Plasma", "SM11": "Plasma",
    "SM12": "Plasma", "SM13": "Plasma", "SM14": "Serum", "SM15": "Serum",
}

# Specimen class code -> collection timepoint (empty text where the class has none).
TIMEPOINT_BY_CLASS = {
    "SM01": "", "SM02": "PREDOSE", "SM03": "EOI", "SM04": "2HR", "SM05": "24HR", "SM06": "",
    "SM07": "PREDOSE", "SM09": "PREDOSE", "SM10": "", "SM11": "PREDOSE", "SM12": "EOI",
    "SM13": "24HR", "SM14": "", "SM15": "PREDOSE",
}

# Visit names that are already subject statuses, and the visit that means randomisation.
STATUS_VISIT_NAMES = ("Screen Failure", "Screening", "Re-Screened")
RANDOMIZATION_VISIT = "Randomization Visit"
RANDOMIZED_STATUS = "Randomized"
OTHER_STATUS = "OTHER"

# Qualifiers removed from new column names of rename rules, literally and in this order.
COLUMN_QUALIFIERS = ("Samples.", "Specimens.", "Sample.", "Specimen.", "Assays.", "Study.")


def _lookup(mapping: dict[str, str], key) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), as_col(key))


def class_code(specimen_class) -> Column:
    """Class code: the first four characters of the SMART specimen class."""
    return F.substring(as_col(specimen_class), 1, 4)


def specimen_type(code) -> Column:
    """Serum or Plasma for a known class code (case matters), NULL otherwise."""
    return _lookup(SPECIMEN_TYPE_BY_CLASS, code)


def timepoint(code) -> Column:
    """Collection timepoint of a class code, empty text for untimed classes, NULL if unknown."""
    return _lookup(TIMEPOINT_BY_CLASS, code)


def visit_status(visit_name) -> Column:
    """Subject status implied by a visit name, by exact text; anything else (NULL too) is OTHER."""
    v = as_col(visit_name)
    return F.when(v.isin(*STATUS_VISIT_NAMES), v) \
        .when(v == RANDOMIZATION_VISIT, F.lit(RANDOMIZED_STATUS)) \
        .otherwise(F.lit(OTHER_STATUS))


def strip_qualifiers(c, qualifiers=COLUMN_QUALIFIERS) -> Column:
    """Remove every literal occurrence of each qualifier, in order (``Sample ID`` is unchanged)."""
    out = as_col(c)
    for q in qualifiers:
        out = F.replace(out, F.lit(q), F.lit(""))
    return out


def normalized_status(c) -> Column:
    """Status text compared without surrounding white space and case."""
    return F.lower(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""))
