"""Setting rows aside whose required values can't be typed, instead of stopping at the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import coerce
from cadence.plans.profiling import REJECT_RULES, cast_outcome

FAULTS = "columns_at_fault"


def split_rows(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of the raw file ``name`` that the store casts accept, and the others.

    The others keep their raw values and get ``columns_at_fault``, the names of the
    columns that a strict cast or the order date stops at.  Values that a lenient cast
    turns into NULL are no fault.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    failing = [
        f"CASE WHEN ({cast_outcome(coerce.ident(c), rule, types[c])}) = 'fail' THEN {coerce.text(c)} END"
        for c, rule in REJECT_RULES[name].items() if c in types
    ]
    judged = raw.withColumn(FAULTS, F.expr(f"array_compact(array({', '.join(failing)}))"))
    return judged.where(F.size(FAULTS) == 0).drop(FAULTS), judged.where(F.size(FAULTS) > 0)
