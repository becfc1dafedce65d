"""DataFrame -> DataFrame building blocks shared by the jobs."""

from cliniflow.operators.columns import (drop_existing, drop_incomplete, keep, null_columns, rename,
                                         with_prefix)
from cliniflow.operators.joins import anti_join_null_safe, full_outer_join, join_null_matching
from cliniflow.operators.latest import (asc, desc, first_per_group, newest_files,
                                        newest_snapshot, snapshot_sequence)
from cliniflow.operators.ordinal import with_ordinal
from cliniflow.operators.reshape import stack_cells, unpivot_reported

__all__ = [
    "anti_join_null_safe", "asc", "desc", "drop_existing", "drop_incomplete", "first_per_group", "full_outer_join",
    "join_null_matching", "keep", "newest_files", "newest_snapshot", "null_columns", "rename",
    "snapshot_sequence", "stack_cells", "unpivot_reported", "with_ordinal", "with_prefix",
]
