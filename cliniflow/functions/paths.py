"""Path and file-name parts, on plain ``/``-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliniflow.functions.common import as_col


def base_name(path) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(as_col(path), "/", -1)


def parent_folder(path) -> Column:
    """Path up to, not including, its last ``/`` (empty text when there is none)."""
    return F.regexp_extract(as_col(path), r"^(.*)/[^/]*$", 1)


def extension_lower(file_name) -> Column:
    """Lower-cased text after the last ``.``, empty text when the name has no ``.``."""
    name = as_col(file_name)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise("")


def extension_dotted(file_name) -> Column:
    """The name from its last ``.`` on (``a.b.svs`` -> ``.svs``), empty text when there is none."""
    name = as_col(file_name)
    return F.when(F.instr(name, ".") > 0,
                  F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise("")


def stem_first_dot(file_name) -> Column:
    """The name up to its first ``.`` (``TX01_002.ome.tif`` -> ``TX01_002``)."""
    return F.substring_index(as_col(file_name), ".", 1)


def strip_prefix(path, prefix: str) -> Column:
    """``path`` without a leading ``prefix``; unchanged when it does not start with it."""
    path = as_col(path)
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)) \
        .otherwise(path)


def name_stem(name, marker: str) -> Column:
    """Text before the first ``marker`` (the whole text when absent)."""
    return F.substring_index(as_col(name), marker, 1)


def contains_all_ci(c, parts) -> Column:
    """True when the text contains every one of ``parts``, ignoring case (literal, no wildcards)."""
    lowered = F.lower(as_col(c))
    cond = F.lit(True)
    for part in parts:
        cond = cond & lowered.contains(part.lower())
    return cond
