"""Dossiers for pending cases: why a transaction scored, what its sender did before, and how many
risky senders its receiver has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.features import OUTGOING_TYPES
from ledgerwatch.operators.chunks import earlier_chunks, in_chunks, within_chunk
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES
from ledgerwatch.plans.warehouse import HIGH_RISK_THRESHOLD, PENDING
from ledgerwatch.sources.tables import stored

# A sender's transactions in the order in which they were made: by hour, then export line.
_ORDER = ("step", "line")

_BRIEF = ("transaction_id", "step", "type", "amount", "receiver_account", "is_fraud")


def risk_reasons() -> Column:
    """The score rules that hold for a transaction, heaviest first."""
    rules = {
        "drained": F.col("account_drained"),
        "outgoing": F.col("type").isin(*OUTGOING_TYPES),
        "extreme": F.col("transaction_size") == "Extreme",
        "high_value": F.col("transaction_size") == "High-Value",
        "flagged": F.col("is_flagged_fraud"),
    }
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in rules.items()]))


def sender_past(fact: DataFrame, k: int, chunks: int | None = None) -> DataFrame:
    """For every transaction: how many its sender made before it, how many of those were fraud, and
    the ``k`` latest of them, latest first.

    A sender's transactions are cut into chunks. Each chunk keeps its own ``k`` latest; as every
    chunk holds a transaction at least, the ``k`` chunks before one are enough to fill its list.
    """
    rows = fact.withColumn("line", F.expr("CAST(substring(transaction_id, 4) AS BIGINT)")).select(
        "sender_account", "line", "account_drained", "transaction_size", "is_flagged_fraud", *_BRIEF)
    rows = in_chunks(rows, "sender_account", _ORDER, chunks)
    brief = F.struct(*_BRIEF)

    order = within_chunk("sender_account", _ORDER)
    past = order.rowsBetween(Window.unboundedPreceding, -1)
    here = rows.select("sender_account", "chunk", "transaction_id", risk_reasons().alias("risk_reasons"),
                       F.count(F.lit(1)).over(past).alias("count"), F.count_if("is_fraud").over(past).alias("frauds"),
                       F.collect_list(brief).over(order.rowsBetween(-k, -1)).alias("latest"))

    from_end = Window.partitionBy("sender_account", "chunk").orderBy(*[F.desc(c) for c in _ORDER])
    kept = F.when(F.row_number().over(from_end) <= k, F.struct(*_ORDER, brief.alias("brief")))
    ends = rows.withColumn("kept", kept).groupBy("sender_account", "chunk").agg(
        F.count(F.lit(1)).alias("count"), F.count_if("is_fraud").alias("frauds"),
        F.sort_array(F.collect_list("kept")).alias("latest"))
    before = earlier_chunks("sender_account")
    carried = ends.select("sender_account", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"),
                          F.coalesce(F.sum("frauds").over(before), F.lit(0)).alias("earlier_frauds"),
                          F.flatten(F.collect_list("latest.brief").over(earlier_chunks("sender_account", k))).alias("carried"))
    return here.join(carried, ["sender_account", "chunk"]).select(
        "transaction_id", "risk_reasons", (F.col("earlier") + F.col("count")).alias("earlier_transactions"),
        (F.col("earlier_frauds") + F.col("frauds")).alias("earlier_frauds"),
        F.slice(F.reverse(F.concat("carried", "latest")), 1, k).alias("recent_transactions"))


def case_dossiers(fact: DataFrame, cases: DataFrame, k: int = 10, threshold: int = HIGH_RISK_THRESHOLD,
                  chunks: int | None = None) -> DataFrame:
    """One row for each pending case of ``cases``, the current case table."""
    pending = stored(cases.filter(F.col("investigation_status") == PENDING).select(
        "transaction_id", "customer_id", "receiver_id", "amount", "risk_score", "priority", "analyst_notes", "recommendation"),
        "pending-cases")
    senders = pending.select(F.col("customer_id").alias("sender_account"))
    past = stored(sender_past(fact.join(senders, "sender_account", "left_semi"), k, chunks)
                  .join(pending.select("transaction_id"), "transaction_id", "left_semi"), "sender-past")
    risky = fact.filter(F.col("is_fraud") | (F.col("risk_score") >= threshold))
    reach = stored(risky.groupBy(F.col("receiver_account").alias("receiver_id")).agg(
        F.count_distinct("sender_account").alias("receiver_risky_senders")), "receiver-reach")
    return pending.join(past, "transaction_id").join(reach, "receiver_id", "left").select(
        *pending.columns, "risk_reasons", "earlier_transactions", "earlier_frauds", "recent_transactions",
        F.coalesce("receiver_risky_senders", F.lit(0)).cast("long").alias("receiver_risky_senders"))


# ---------------------------------------------------------------- the same result as one SQL statement

CASE_DOSSIERS_SQL = WAREHOUSE_CTES + """
, past AS (
  SELECT transaction_id, transaction_size, type, account_drained, is_flagged_fraud,
         count(*) OVER before AS earlier_transactions, count(*) FILTER (WHERE is_fraud) OVER before AS earlier_frauds,
         list({'transaction_id': transaction_id, 'step': step, 'type': type, 'amount': amount,
               'receiver_account': receiver_account, 'is_fraud': is_fraud})
           OVER (PARTITION BY sender_account ORDER BY step, CAST(substr(transaction_id, 4) AS BIGINT)
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS latest
  FROM fact
  WINDOW before AS (PARTITION BY sender_account ORDER BY step, CAST(substr(transaction_id, 4) AS BIGINT)
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), reach AS (
  SELECT receiver_account, count(DISTINCT sender_account) AS senders
  FROM fact WHERE is_fraud OR risk_score >= 60 GROUP BY receiver_account
)
SELECT m.transaction_id, m.customer_id, m.receiver_id, m.amount, m.risk_score, m.priority, m.analyst_notes, m.recommendation,
       list_filter([CASE WHEN p.account_drained THEN 'drained' END, CASE WHEN p.type IN ('CASH_OUT', 'TRANSFER') THEN 'outgoing' END,
                    CASE WHEN p.transaction_size = 'Extreme' THEN 'extreme' END,
                    CASE WHEN p.transaction_size = 'High-Value' THEN 'high_value' END,
                    CASE WHEN p.is_flagged_fraud THEN 'flagged' END], lambda x: x IS NOT NULL) AS risk_reasons,
       p.earlier_transactions, p.earlier_frauds, COALESCE(list_reverse(p.latest), []) AS recent_transactions,
       COALESCE(r.senders, 0) AS receiver_risky_senders
FROM merged m JOIN past p ON p.transaction_id = m.transaction_id LEFT JOIN reach r ON r.receiver_account = m.receiver_id
WHERE m.investigation_status = 'Pending Review'"""
