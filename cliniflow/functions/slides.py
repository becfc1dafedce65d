"""Fields derived from slide records: study tag, file extension and viewer link."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliniflow.functions.common import as_col

# Base address of the slide viewer; the share-relative path follows it.
VIEWER_BASE_URL = "https://viewer.example.org/view?path="
# Marker that ends the study code inside a request text such as 'R2021-0457-(Tox) ...'.
STUDY_MARKER = "-("
# Folder of the tox scanner on the slide share; the latest-scan candidates start with it.
TOX_SCANNER_PREFIX = "NDP_tox_path"
# Mount point of the slide share; file paths are stored relative to it.
SLIDE_SHARE_ROOT = "/mnt/pathshare/scanner_out/ndp/"
# Whole-slide image extensions that are catalogued (case matters).
SLIDE_EXTENSIONS = (".svs", ".tif", ".ndpi", ".vms", ".vmu", ".scn", ".mrxs", ".tiff",
                    ".svslide", ".bif")
# Image property that holds the scanner objective power.
OBJECTIVE_POWER_KEY = "openslide.objective-power"


def study_tag(request) -> Column:
    """``'[' + text before the first '-(' + ']'``; ``'[]'`` when the marker or the value is absent."""
    r = as_col(request)
    return F.when(F.instr(r, STUDY_MARKER) > 0,
                  F.concat(F.lit("["), F.substring_index(r, STUDY_MARKER, 1), F.lit("]"))) \
        .otherwise(F.lit("[]"))


def slide_extension(path) -> Column:
    """Last four characters, with ``ndpi`` spelt ``.ndpi``; NULL under four characters."""
    p = as_col(path)
    last4 = F.substring(p, -4, 4)
    return F.when(F.length(p) >= 4,
                  F.when(last4 == "ndpi", F.lit(".ndpi")).otherwise(last4))


_VIEWER_PATTERN = r"^[^/]*/[^/]*/([^/]*)/(.*)$"


def viewer_url(path, base: str = VIEWER_BASE_URL) -> Column:
    """Viewer link: base + third path segment + ``%2F`` + the remainder (later slashes kept).

    NULL when the path has fewer than three ``/``.
    """
    p = as_col(path)
    return F.when(p.rlike(_VIEWER_PATTERN),
                  F.concat(F.lit(base), F.regexp_extract(p, _VIEWER_PATTERN, 1), F.lit("%2F"),
                           F.regexp_extract(p, _VIEWER_PATTERN, 2)))


def magnification_label(properties, key: str = OBJECTIVE_POWER_KEY) -> Column:
    """``'40'`` -> ``'40x'``; ``'Null'`` when the map lacks the key; NULL when there is no map."""
    props = as_col(properties)
    power = F.try_element_at(props, F.lit(key))
    return F.when(props.isNull(), F.lit(None).cast("string")) \
        .when(power.isNull(), F.lit("Null")) \
        .otherwise(F.concat(power, F.lit("x")))
