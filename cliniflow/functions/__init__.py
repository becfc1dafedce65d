"""Column builders used by the jobs; every one is a native Spark expression (no Python UDFs)."""

from cliniflow.functions.codes import (class_code, specimen_type, strip_qualifiers, timepoint,
                                       visit_status)
from cliniflow.functions.dates import (date_at, file_date_token, file_token_date,
                                       first_timestamp_ntz, serial_or_timestamp, utc_date,
                                       yyyymmdd_date)
from cliniflow.functions.ids import remove_all, specimen_id, strip_float_tail, zero_pad_single
from cliniflow.functions.paths import (base_name, extension_dotted, extension_lower,
                                       parent_folder, stem_first_dot, strip_prefix)
from cliniflow.functions.slides import magnification_label, slide_extension, study_tag, viewer_url

__all__ = [
    "base_name", "class_code", "date_at", "extension_dotted", "extension_lower",
    "file_date_token", "file_token_date", "first_timestamp_ntz", "magnification_label",
    "parent_folder", "remove_all", "serial_or_timestamp", "slide_extension", "specimen_id",
    "specimen_type", "stem_first_dot", "strip_float_tail", "strip_prefix", "strip_qualifiers",
    "study_tag", "timepoint", "utc_date", "viewer_url", "visit_status", "yyyymmdd_date",
    "zero_pad_single",
]
