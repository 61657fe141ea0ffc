"""Plain SQL statements of the warehouse, for checking the DataFrame plans.

Every query module carries a ``<QUERY>_SQL`` constant: the same result written as one
SQL statement over the input tables (``txn_feed``, ``case_updates``,
``insight_requests``, ``type_dim``) in a portable dialect that DuckDB runs. They use the
textbook forms (global ``NTILE``, ``PERCENT_RANK``, correlated subqueries) so that they
check the distributed rewrites independently. Rounding is done on integers (cents and
counts), half away from zero, so no floating-point division is involved.
"""

from __future__ import annotations


def half_up(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero."""
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


def scaled_ratio(num: str, den: str, places: int, dtype: str) -> str:
    """``num / den`` for integer operands, rounded half up to ``places`` and typed."""
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    n = f"(CAST({num} AS HUGEINT) * {10 ** places})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE CAST({half_up(n, d)} AS DECIMAL(30,0)) * {unit} END"
            f" AS {dtype})")


def pct(part: str, whole: str, places: int = 2, dtype: str = "DECIMAL(5,2)") -> str:
    """``100 * part / whole`` for counts."""
    return scaled_ratio(f"100 * CAST({part} AS HUGEINT)", whole, places, dtype)


def cents(money: str) -> str:
    return f"CAST(({money}) * 100 AS HUGEINT)"


OUTGOING = "('CASH_OUT', 'TRANSFER')"

# Standard features, the fact table and the derived tables, as common table expressions.
WAREHOUSE_CTES = f"""
WITH RECURSIVE feat0 AS (
  SELECT *,
    printf('TXN%08d', line_no) AS Transaction_ID,
    CAST(((step - 1) % 24 + 24) % 24 AS INTEGER) AS Hour,
    CAST(floor((step - 1) / 24.0) + 1 AS INTEGER) AS Day,
    CASE WHEN amount >= 1500000 THEN 'Extreme' WHEN amount >= 441000 THEN 'High-Value'
         WHEN amount >= 100000 THEN 'Significant' ELSE 'Routine' END AS Transaction_Size,
    CASE WHEN type IN {OUTGOING} THEN 'High' ELSE 'Low' END AS Transaction_Risk,
    CAST(newbalanceOrig - oldbalanceOrg AS DECIMAL(15,2)) AS Balance_Change,
    COALESCE(type IN {OUTGOING} AND oldbalanceOrg > 0 AND newbalanceOrig = 0, false) AS Account_Drained
  FROM txn_feed
), feat1 AS (
  SELECT *, CAST(LEAST(GREATEST(
      CASE WHEN Account_Drained THEN 40 ELSE 0 END
    + CASE WHEN Transaction_Risk = 'High' THEN 20 ELSE 0 END
    + CASE WHEN Transaction_Size = 'Extreme' THEN 25 ELSE 0 END
    + CASE WHEN Transaction_Size = 'High-Value' THEN 10 ELSE 0 END
    + CASE WHEN isFlaggedFraud = 1 THEN 15 ELSE 0 END, 0), 100) AS INTEGER) AS Risk_Score
  FROM feat0
), eng AS (
  SELECT *, CASE WHEN Risk_Score >= 80 THEN 'Critical' WHEN Risk_Score >= 60 THEN 'High'
                 WHEN Risk_Score >= 40 THEN 'Medium' ELSE 'Low' END AS Priority
  FROM feat1
), fact AS (
  SELECT Transaction_ID AS transaction_id, step, Hour AS hour, Day AS day, type, amount,
         Transaction_Size AS transaction_size, nameOrig AS sender_account, nameDest AS receiver_account,
         oldbalanceOrg, newbalanceOrig, Balance_Change AS balance_change, Account_Drained AS account_drained,
         oldbalanceDest, newbalanceDest, isFraud = 1 AS is_fraud, isFlaggedFraud = 1 AS is_flagged_fraud,
         Risk_Score AS risk_score, Priority AS priority
  FROM eng
  WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND nameOrig IS NOT NULL
    AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND nameDest IS NOT NULL
    AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL AND isFraud IS NOT NULL
    AND isFlaggedFraud IS NOT NULL
), cust0 AS (
  SELECT sender_account AS customer_id, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f,
         sum(amount) AS amt, max(amount) AS highest, sum(risk_score) AS score,
         count(*) FILTER (WHERE account_drained) AS drains
  FROM fact GROUP BY sender_account
), cust AS (
  SELECT customer_id, CAST(n AS BIGINT) AS total_transactions, CAST(f AS BIGINT) AS fraud_transactions,
         {pct('f', 'n')} AS fraud_percentage,
         CAST(CAST({half_up(cents('amt'), 'CAST(n AS HUGEINT)')} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(15,2))
           AS average_amount,
         CAST(highest AS DECIMAL(15,2)) AS highest_transaction,
         CAST({half_up('CAST(score AS HUGEINT)', 'CAST(n AS HUGEINT)')} AS INTEGER) AS average_risk_score,
         CAST(drains AS BIGINT) AS account_drained_count,
         (f > 0 OR score >= 60 * n) AS high_risk_customer_flag
  FROM cust0
), cases AS (
  SELECT transaction_id, sender_account AS customer_id, receiver_account AS receiver_id, amount, risk_score,
         priority, type AS transaction_type, account_drained, is_flagged_fraud,
         'Pending Review' AS investigation_status, CAST(NULL AS VARCHAR) AS analyst_notes,
         CAST(NULL AS VARCHAR) AS recommendation
  FROM fact WHERE is_fraud OR risk_score >= 60
), edits AS (
  SELECT transaction_id,
         arg_max(investigation_status, (update_seq, updated_at, update_id)) FILTER (WHERE investigation_status IS NOT NULL) AS s,
         arg_max(analyst_notes, (update_seq, updated_at, update_id)) FILTER (WHERE analyst_notes IS NOT NULL) AS n,
         arg_max(recommendation, (update_seq, updated_at, update_id)) FILTER (WHERE recommendation IS NOT NULL) AS r
  FROM case_updates GROUP BY transaction_id
), merged AS (
  SELECT c.transaction_id, c.customer_id, c.receiver_id, c.amount, c.risk_score, c.priority,
         c.transaction_type, c.account_drained, c.is_flagged_fraud,
         COALESCE(e.s, c.investigation_status) AS investigation_status,
         COALESCE(e.n, c.analyst_notes) AS analyst_notes,
         COALESCE(e.r, c.recommendation) AS recommendation
  FROM cases c LEFT JOIN edits e ON c.transaction_id = e.transaction_id
), daily0 AS (
  SELECT day, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f,
         sum(amount) FILTER (WHERE is_fraud) AS fsum, max(amount) FILTER (WHERE is_fraud) AS fmax
  FROM fact GROUP BY day
), daily AS (
  SELECT day, CAST(n AS BIGINT) AS total_transactions, CAST(f AS BIGINT) AS fraud_transactions,
         {pct('f', 'n')} AS fraud_percentage,
         CAST(COALESCE(fsum, 0) AS DECIMAL(20,2)) AS fraud_amount,
         CAST(CASE WHEN f = 0 THEN NULL ELSE
           CAST({half_up(cents('fsum'), 'CAST(f AS HUGEINT)')} AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(15,2))
           AS average_fraud_amount,
         CAST(COALESCE(fmax, 0) AS DECIMAL(15,2)) AS highest_fraud_amount
  FROM daily0
), hourly AS (
  SELECT hour, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
         CAST(COALESCE(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(20,2)) AS fraud_amount,
         {pct('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
  FROM fact GROUP BY hour
), priority_cases AS (
  SELECT m.transaction_id, m.customer_id, m.amount, m.priority, m.investigation_status,
         c.fraud_percentage AS sender_historic_fraud_rate, c.account_drained_count AS sender_prior_drains,
         m.risk_score
  FROM merged m JOIN cust c ON m.customer_id = c.customer_id
  WHERE m.investigation_status = 'Pending Review' AND m.priority IN ('Critical', 'High')
)
"""
