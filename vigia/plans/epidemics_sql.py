"""Expected-result SQL (DuckDB dialect) of the epidemic jobs, over the same tables."""

from __future__ import annotations

from vigia.functions import codes
from vigia.plans.notifications_sql import ISO_DATE_SQL, SILVER_CTE

_DATE = f"({ISO_DATE_SQL})"


def _date(column: str) -> str:
    return _DATE.replace("DT_NOTIFIC", column)


WEEKLY_CTE = SILVER_CTE + f""",
weekly AS (
  SELECT upper(trim(SG_UF_NOT, ' ')) AS uf, CAST({_DATE} - CAST(dayofweek({_DATE}) AS INTEGER) AS DATE) AS semana,
    count(*) AS notificacoes
  FROM silver
  WHERE upper(trim(SG_UF_NOT, ' ')) IN {tuple(codes.STATE_CODES)}
    AND CAST(ingested_at AS DATE) - {_DATE} BETWEEN 0 AND 730
  GROUP BY ALL)"""

REPRODUCTION_SQL = WEEKLY_CTE + """,
expected AS (
  SELECT w.*, CASE WHEN w.semana >= (SELECT min(semana) FROM weekly) + 21 THEN
    0.7 * coalesce(a.notificacoes, 0) + 0.25 * coalesce(b.notificacoes, 0) + 0.05 * coalesce(c.notificacoes, 0)
    END::DOUBLE AS esperado
  FROM weekly w
  LEFT JOIN weekly a ON a.uf = w.uf AND a.semana = w.semana - 7
  LEFT JOIN weekly b ON b.uf = w.uf AND b.semana = w.semana - 14
  LEFT JOIN weekly c ON c.uf = w.uf AND c.semana = w.semana - 21)
SELECT *, notificacoes / nullif(esperado, 0) AS r,
  notificacoes / nullif(esperado, 0) * exp(-1.96 / sqrt(notificacoes)) AS r_min,
  notificacoes / nullif(esperado, 0) * exp(1.96 / sqrt(notificacoes)) AS r_max
FROM expected
"""

HOSPITAL_STAYS_SQL = SILVER_CTE + f""",
stays AS (
  SELECT FAIXA_ETARIA, DT_EVOLUCA IS NOT NULL AS ended,
    CASE WHEN DT_EVOLUCA IS NULL THEN CAST(ingested_at AS DATE) ELSE {_date("DT_EVOLUCA")} END - {_date("DT_INTERNA")} AS dia
  FROM silver JOIN notification_dates USING (row_id)),
valid AS (SELECT * FROM stays WHERE dia BETWEEN 0 AND 365),
days AS (SELECT FAIXA_ETARIA, dia, count(*) AS saidas FROM valid WHERE ended GROUP BY ALL),
risk AS (
  SELECT d.FAIXA_ETARIA, d.dia, count(*) AS em_risco, any_value(d.saidas) AS saidas
  FROM days d JOIN valid v ON v.FAIXA_ETARIA = d.FAIXA_ETARIA AND v.dia >= d.dia GROUP BY ALL)
SELECT r.FAIXA_ETARIA, CAST(r.dia AS INTEGER) AS dia, r.em_risco, r.saidas, product(1 - e.saidas / e.em_risco) AS ainda_internados
FROM risk r JOIN risk e ON e.FAIXA_ETARIA = r.FAIXA_ETARIA AND e.dia <= r.dia GROUP BY ALL
"""

#: Exact numbers, which the estimates from stored summaries come close to.
DISTINCT_NUMBERS_SQL = """
WITH first_seen AS (SELECT NU_NOTIFIC, min(CAST(ingested_at AS DATE)) AS data FROM notifications WHERE NU_NOTIFIC IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(ingested_at AS DATE) AS data, count(*) AS linhas, count(DISTINCT NU_NOTIFIC) AS numeros FROM notifications GROUP BY 1)
SELECT d.data, any_value(d.linhas) AS linhas, any_value(d.numeros) AS numeros, count(f.data) AS numeros_ate
FROM days d LEFT JOIN first_seen f ON f.data <= d.data GROUP BY 1
"""
