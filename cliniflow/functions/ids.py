"""Identifier cleaning.

Exported ids often passed through a spreadsheet or a float column and come back as ``1001.0``.
Only a trailing dot followed by zeros is removed, so ``10.05`` stays as it is and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliniflow.functions.common import as_col

FLOAT_TAIL = r"\.0+$"


def strip_float_tail(c) -> Column:
    """``'1001.0'`` -> ``'1001'``, ``'1001.00'`` -> ``'1001'``, ``'10.05'`` unchanged, NULL kept."""
    return F.regexp_replace(as_col(c), FLOAT_TAIL, "")


def remove_all(c, text: str) -> Column:
    """Remove every literal occurrence of ``text`` (such as ``*`` export artefacts)."""
    return F.replace(as_col(c), F.lit(text), F.lit(""))


def zero_pad_single(c) -> Column:
    """Put ``0`` in front of one-character values: ``'3'`` -> ``'03'``; ``'12'``, ``'123'`` unchanged.

    ``lpad`` is not used because it truncates values longer than the pad width.
    """
    c = as_col(c)
    return F.when(F.length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c)


def specimen_id(accession, container) -> Column:
    """Lab specimen id: cleaned accession number followed by the padded container number.

    NULL when either part is NULL, so a partial key never matches anything.
    """
    return F.concat(strip_float_tail(accession), zero_pad_single(container))


def number_text(c, scale: int = 10) -> Column:
    """A numeric id as plain text without exponent or float tail (6.512345678E9 -> '6512345678').

    Doubles are cast through a decimal so that large values are not printed in scientific form.
    """
    text = as_col(c).cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
