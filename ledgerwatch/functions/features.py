"""Feature and scoring rules of the three feature profiles, as column expressions.

Every rule is null-safe the way the scoring needs it: a comparison on a missing input
counts as false, so a row with gaps still gets a score. Thresholds and weights are
arguments with the profiles' values as defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that move money out of the sender's account.
OUTGOING_TYPES = ("CASH_OUT", "TRANSFER")

# Lower edges of the size bands and their labels, smallest first.
SIZE_EDGES = (100000, 441000, 1500000)
SIZE_LABELS = ("Routine", "Significant", "High-Value", "Extreme")

# Priority cut-offs on the 0-100 score, highest first.
PRIORITY_CUTOFFS = ((80, "Critical"), (60, "High"), (40, "Medium"))
PRIORITY_FLOOR = "Low"
PRIORITY_ORDER = ("Critical", "High", "Medium", "Low")


def _true(cond: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_outgoing(type_col: str = "type") -> Column:
    return _true(F.col(type_col).isin(*OUTGOING_TYPES))


def transaction_id(line_no: str = "line_no") -> Column:
    """``TXN`` plus the 1-based line position, zero-padded to at least eight digits."""
    return F.format_string("TXN%08d", F.col(line_no))


def transaction_id_extended(line_no: str = "line_no") -> Column:
    """``TXN_`` plus the 0-based line position, unpadded."""
    return F.concat(F.lit("TXN_"), (F.col(line_no) - 1).cast("string"))


def hour_of_day(step: str = "step") -> Column:
    """Hour 0-23 of a 1-based hourly step (step 1 is hour 0 of day 1)."""
    return F.pmod(F.col(step) - 1, F.lit(24)).cast("int")


def day_number(step: str = "step") -> Column:
    """1-based day of a 1-based hourly step; step 0 falls on day 0."""
    return (F.floor((F.col(step) - 1) / 24) + 1).cast("int")


def preview_hour(step: str = "step") -> Column:
    """Preview clock: hour = step mod 24, so step 24 is hour 0."""
    return F.pmod(F.col(step), F.lit(24)).cast("int")


def preview_day(step: str = "step") -> Column:
    """Preview clock: day = floor(step / 24) + 1, so step 24 is day 2."""
    return (F.floor(F.col(step) / 24) + 1).cast("int")


def transaction_size(amount: str = "amount", edges: Sequence[float] = SIZE_EDGES,
                     labels: Sequence[str] = SIZE_LABELS) -> Column:
    """Left-closed size bands; missing and negative amounts fall in the lowest band."""
    expr = None
    for edge, label in sorted(zip(edges, labels[1:]), reverse=True):
        cond = F.col(amount) >= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[0])


def transaction_risk(type_col: str = "type") -> Column:
    """Standard risk level: outgoing types are High, everything else Low."""
    return F.when(is_outgoing(type_col), "High").otherwise("Low")


def transaction_risk_extended(type_col: str = "type") -> Column:
    """Extended risk level: TRANSFER High, CASH_OUT Medium, else Low."""
    t = F.col(type_col)
    return F.when(t == "TRANSFER", "High").when(t == "CASH_OUT", "Medium").otherwise("Low")


def balance_change() -> Column:
    """Sender balance after minus before; negative means money left the account."""
    return (F.col("newbalanceOrig") - F.col("oldbalanceOrg")).cast("decimal(15,2)")


def account_drained(type_col: str = "type") -> Column:
    """Outgoing, a positive balance before and exactly zero after; false on gaps."""
    return _true(is_outgoing(type_col) & (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0))


def orig_balance_error(type_col: str = "type") -> Column:
    """Distance between the expected and the reported sender balance after the move."""
    expected = F.when(is_outgoing(type_col), F.col("oldbalanceOrg") - F.col("amount")).otherwise(
        F.col("oldbalanceOrg")
    )
    return F.round(F.abs(expected - F.col("newbalanceOrig")), 2).cast("decimal(15,2)")


def balance_inconsistency_flag(error: str = "Orig_Balance_Error", tolerance: float = 0.01) -> Column:
    return F.when(_true(F.col(error) > F.lit(tolerance)), 1).otherwise(0)


def weighted_score(rules: Sequence[tuple[int, Column]], low: int = 0, high: int = 100) -> Column:
    """Sum of the weights of the rules that hold, clipped to ``[low, high]``."""
    total = sum((F.when(_true(cond), F.lit(w)).otherwise(F.lit(0)) for w, cond in rules), F.lit(0))
    return F.least(F.greatest(total, F.lit(low)), F.lit(high)).cast("int")


def standard_score_rules(drained="Account_Drained", risk="Transaction_Risk", size="Transaction_Size",
                         flagged="isFlaggedFraud") -> list[tuple[int, Column]]:
    """Standard weights: drained 40, High risk 20, Extreme 25, High-Value 10, legacy flag 15."""
    return [
        (40, F.col(drained)),
        (20, F.col(risk) == "High"),
        (25, F.col(size) == "Extreme"),
        (10, F.col(size) == "High-Value"),
        (15, F.col(flagged) == 1),
    ]


def extended_score_rules(drained="Account_Drained", type_col="type", size="Transaction_Size",
                         inconsistent="Balance_Inconsistency_Flag",
                         flagged="isFlaggedFraud") -> list[tuple[int, Column]]:
    """Extended weights: drained 35, TRANSFER 20, CASH_OUT 10, Extreme 25, High-Value 15,
    balance inconsistency 15, legacy flag 20."""
    return [
        (35, F.col(drained) == 1),
        (20, F.col(type_col) == "TRANSFER"),
        (10, F.col(type_col) == "CASH_OUT"),
        (25, F.col(size) == "Extreme"),
        (15, F.col(size) == "High-Value"),
        (15, F.col(inconsistent) == 1),
        (20, F.col(flagged) == 1),
    ]


def priority(score: str = "Risk_Score", cutoffs=PRIORITY_CUTOFFS, floor: str = PRIORITY_FLOOR) -> Column:
    """First matching cut-off from the top; below all of them is the floor label."""
    expr = None
    for cut, label in cutoffs:
        cond = F.col(score) >= F.lit(cut)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(floor)


def priority_rank(col: str = "priority") -> Column:
    """Sort key that puts Critical, High, Medium first and everything else after."""
    expr = None
    for i, label in enumerate(PRIORITY_ORDER[:-1]):
        cond = F.col(col) == label
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.otherwise(len(PRIORITY_ORDER) - 1)
