"""Row validation with reasons, and the quarantine of rejected rows.

Every stored row is judged on its own; the second and later copies of an
exact repeat also get ``repeated_row``.  Copies are counted with one hash
aggregation over whole rows (combined map-side, so even one row repeated
across a third of the table stays cheap) and then expanded back to one
output row per stored copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.dedup import replicate_rows

REPEATED = "repeated_row"


def reasons_array(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def flag_rows(
    df: DataFrame,
    checks: Sequence[tuple[str, Column]],
    output: Sequence[str | Column],
    repeated: bool = True,
    by_output: bool = False,
) -> DataFrame:
    """One row per flagged stored row: ``output`` columns plus ``reasons``.

    ``checks`` are (reason, condition) pairs evaluated on each row; with
    ``repeated`` the copies after the first of an exact repeat are flagged
    ``repeated_row`` ahead of the other reasons.  Rows without a reason are
    left out.  ``by_output`` says that rows equal in ``output`` are copies, as they
    are if it holds the table's key; then nothing else has to be compared.
    """
    if not repeated:
        judged = df.withColumn("reasons", reasons_array(checks))
        return judged.filter(F.size("reasons") > 0).select(*output, "reasons")
    if by_output:
        judged = df.select(*output, reasons_array(checks).alias("_own"))
        return _flagged(count_copies(judged), judged.columns[:-1])
    return flag_counted(count_copies(df), checks, output)


COPIES = "_copies"


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of stored copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def flag_counted(
    counted: DataFrame, checks: Sequence[tuple[str, Column]], output: Sequence[str | Column]
) -> DataFrame:
    """``flag_rows`` over distinct rows that carry their copy count, so a job
    that also needs the distinct rows shuffles the table only once."""
    return _flagged(counted.withColumn("_own", reasons_array(checks)), output)


def _flagged(judged: DataFrame, output: Sequence[str | Column]) -> DataFrame:
    """First copies with reasons of their own, and every later copy."""
    first = judged.filter(F.size("_own") > 0).select(*output, F.col("_own").alias("reasons"))
    later = (
        judged.filter(F.col(COPIES) > 1)
        .select(*output, F.concat(F.array(F.lit(REPEATED)), F.col("_own")).alias("reasons"),
                (F.col(COPIES) - 1).alias("_n"))
    )
    return first.unionByName(replicate_rows(later, "_n").drop("_n"))
